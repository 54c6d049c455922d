"""Jobs over the labeled corpus: features in long form, training, scoring."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from murmurate.operators import features as fx
from murmurate.operators import sentiment as sm
from murmurate.session import new_run_path, work_path, work_root
from murmurate.sources import corpus_csv
from murmurate.sources.tables import read_table

SPLITS = ("train", "validation")
TRAINED_AT_ONCE = 3  # each training keeps its rows and their term counts in the meantime


# ---------------------------------------------------------------- inputs

def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_no, class, text, split of every corpus row."""
    return fx.with_split(fx.corpus_rows(read_table(spark, data_dir, "train_rows")))


def recipes(spark: SparkSession, data_dir: str) -> dict[str, sm.Recipe]:
    return sm.read_recipes(read_table(spark, data_dir, "model_recipes"))


def model_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the model of a recipe name trained on one dataset is saved."""
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "models", key, name)


def results_path(spark: SparkSession, data_dir: str, name: str) -> str:
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return work_path(spark, "results", key, name)


# ---------------------------------------------------------------- scans, tokens

def corpus_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return fx.corpus_rows(read_table(spark, data_dir, "train_rows"))


def corpus_csv_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as CSV files and scan them back: class, text."""
    path = new_run_path(spark, "corpus_csv")
    corpus_csv.write_corpus_csv(read_table(spark, data_dir, "train_rows"), path)
    return corpus_csv.corpus_pairs(corpus_csv.read_corpus_csv(spark, path))


def train_validation_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus(spark, data_dir).select("row_no", "split")


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = corpus_scan(spark, data_dir)
    counts = rows.groupBy("class").agg(F.count(F.lit(1)).alias("n"))
    return sm.label_indexer().transform(counts).select("class", "label", "n")


# DuckDB statements over the train_rows table, used by the tests as an
# independent check of the scan, the split and the label map.
CORPUS_SCAN_SQL = """
SELECT row_no, CAST(polarity AS INT) AS class, coalesce(text, '') AS text FROM train_rows
"""

TRAIN_VALIDATION_SPLIT_SQL = """
SELECT row_no,
       CASE WHEN CAST('0x' || substr(md5('42:' || CAST(row_no AS VARCHAR)), 1, 8) AS UBIGINT) % 100 < 80
            THEN 'train' ELSE 'validation' END AS split
FROM train_rows
"""

LABEL_INDEX_SQL = """
SELECT CAST(polarity AS INT) AS class,
       CASE polarity WHEN 0 THEN 0.0 WHEN 4 THEN 1.0 END AS label, count(*) AS n
FROM train_rows GROUP BY polarity
"""


def _tokens(rows: DataFrame) -> DataFrame:
    return fx.tokenizer("text", "tokens").transform(rows)


def _terms(rows: DataFrame) -> DataFrame:
    return fx.stop_word_remover("tokens", "terms").transform(_tokens(rows))


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_tokens(corpus_scan(spark, data_dir))
            .select("row_no", F.posexplode("tokens").alias("pos", "token"))
            .select("row_no", F.col("pos").cast("int").alias("pos"), "token"))


def tokens_no_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    return (_terms(corpus_scan(spark, data_dir))
            .select("row_no", F.posexplode("terms").alias("pos", "token"))
            .select("row_no", F.col("pos").cast("int").alias("pos"), "token"))


def _grams(rows: DataFrame, terms_col: str, n: int) -> DataFrame:
    return fx.ngrams(n, terms_col, "grams").transform(rows)


def ngram_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    base = _tokens(corpus_scan(spark, data_dir)).select("row_no", "tokens")
    parts = [
        _grams(base, "tokens", n).select(
            "row_no", F.lit(n).alias("n"), F.posexplode("grams").alias("pos", "term"))
        for n in (1, 2, 3)]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("row_no", "n", F.col("pos").cast("int").alias("pos"), "term")


def hashed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = _terms(corpus_scan(spark, data_dir)).select("row_no", "terms")
    return fx.hashed_counts(rows, "terms", ["row_no"], HASHED_FEATURES)


def token_blocklist(spark: SparkSession, data_dir: str) -> DataFrame:
    stage = fx.TokenBlocklist(inputCol="tokens", blocked=["http:"])
    return stage.transform(_tokens(corpus_scan(spark, data_dir))).select("row_no", "class")


# ---------------------------------------------------------------- vocabulary and weights

def _recipe_terms(rows: DataFrame, recipe: sm.Recipe) -> list[tuple[int, DataFrame]]:
    """(n, DataFrame of row_no + grams array) for each order of a recipe."""
    tok = _terms(rows) if recipe.stop_words else _tokens(rows)
    col = "terms" if recipe.stop_words else "tokens"
    return [(n, _grams(tok, col, n).select("row_no", "split", "grams"))
            for n in range(1, recipe.max_n + 1)]


def _vocabulary_of(rows: DataFrame, recipe: sm.Recipe) -> DataFrame:
    """recipe, n, term_index, term, total, doc_freq from the training rows."""
    train = rows.where(F.col("split") == "train")
    parts = []
    for n, grams in _recipe_terms(train, recipe):
        stats = fx.term_stats(grams, "row_no", "grams")
        ranked = fx.rank_terms(stats, recipe.vocab_size)
        parts.append(ranked.select(F.lit(recipe.recipe).alias("recipe"), F.lit(n).alias("n"),
                                   "term_index", "term", "total", "doc_freq"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = corpus(spark, data_dir)
    parts = [_vocabulary_of(rows, r) for _, r in sorted(recipes(spark, data_dir).items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _idf_of(rows: DataFrame, recipe: sm.Recipe) -> DataFrame:
    n_train = rows.where(F.col("split") == "train").count()
    vocab = _vocabulary_of(rows, recipe)
    idf = F.when(F.col("doc_freq") >= recipe.min_doc_freq,
                 F.log(F.lit(float(n_train + 1)) / (F.col("doc_freq") + 1))).otherwise(F.lit(0.0))
    return vocab.select(
        "recipe", "n", "term_index", "term", "doc_freq", idf.alias("idf"))


def idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = corpus(spark, data_dir)
    parts = [_idf_of(rows, r).drop("doc_freq") for _, r in sorted(recipes(spark, data_dir).items())]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _row_term_counts(rows: DataFrame, recipe: sm.Recipe,
                     vocabulary: DataFrame | None = None) -> list[tuple[int, DataFrame]]:
    """(n, row_no + term + tf) over all rows, for each order of a recipe.

    With a ``vocabulary`` (n, term, term_index) only its terms are counted, and
    ``term_index`` stands for ``term``. They are looked up before the counts are shuffled:
    most terms of a text are in no vocabulary, and an index is shorter than a term. The
    recipe bounds the vocabulary, so each executor can hold it.
    """
    out = []
    for n, grams in _recipe_terms(rows, recipe):
        terms, key = grams.select("row_no", F.explode("grams").alias("term")), "term"
        if vocabulary is not None:
            known = vocabulary.where(F.col("n") == n).select("term", "term_index")
            terms, key = terms.join(F.broadcast(known), "term"), "term_index"
        out.append((n, terms.groupBy("row_no", key).agg(F.count(F.lit(1)).alias("tf"))))
    return out


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = corpus(spark, data_dir)
    recipe = recipes(spark, data_dir)["naive_bayes"]
    vocab = _vocabulary_of(rows, recipe).select("term", "term_index")
    (_, counts), = _row_term_counts(rows, recipe)
    return counts.join(vocab, "term").select("row_no", "term_index", "term", "tf")


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = corpus(spark, data_dir)
    recipe = recipes(spark, data_dir)["naive_bayes"]
    idf = _idf_of(rows, recipe).select("term", "term_index", "idf")
    (_, counts), = _row_term_counts(rows, recipe)
    return counts.join(idf, "term").select(
        "row_no", "term_index", (F.col("tf") * F.col("idf")).alias("weight"))


def assembled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = corpus(spark, data_dir)
    recipe = recipes(spark, data_dir)["ngrams"]
    work_root(spark)
    idf = _idf_of(rows, recipe).checkpoint()
    sizes = {r.n: r.size for r in idf.groupBy("n").agg(F.count(F.lit(1)).alias("size")).collect()}
    offsets, acc = {}, 0
    for n in range(1, recipe.max_n + 1):
        offsets[n] = acc
        acc += sizes.get(n, 0)
    parts = []
    for n, counts in _row_term_counts(rows, recipe, idf):
        w = idf.where(F.col("n") == n).select("term_index", "idf")
        parts.append(counts.join(F.broadcast(w), "term_index").select(
            "row_no", (F.col("term_index") + F.lit(offsets[n])).cast("int").alias("feature_index"),
            (F.col("tf") * F.col("idf")).alias("weight")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def nb_model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes parameters computed as aggregations.

    prior = (n_c + 1) / (N + K); likelihood = (w_ct + 1) / (w_c + V). The
    same numbers the fitted Spark model holds (as logarithms).
    """
    rows = corpus(spark, data_dir)
    recipe = recipes(spark, data_dir)["naive_bayes"]
    train = rows.where(F.col("split") == "train")
    labels = label_index_of(train)
    idf = _idf_of(rows, recipe).select("term", "term_index", "idf")
    (_, counts), = _row_term_counts(train, recipe)
    weights = (counts.join(idf, "term")
               .join(train.select("row_no", "class"), "row_no")
               .join(labels.select("class", "label"), "class")
               .groupBy("label", "term_index").agg(F.sum(F.col("tf") * F.col("idf")).alias("w_ct")))
    class_totals = weights.groupBy("label").agg(F.sum("w_ct").alias("w_c"))
    k = labels.count()
    n_all = train.count()
    v = idf.count()
    grid = idf.select("term_index", "term", F.explode(
        F.array(*[F.lit(float(r.label)) for r in labels.collect()])).alias("label"))
    out = (grid.join(weights, ["label", "term_index"], "left")
           .join(labels.select("label", "n"), "label")
           .join(class_totals, "label", "left")
           .select("label", "term_index", "term",
                   ((F.col("n") + 1) / F.lit(n_all + k)).alias("prior"),
                   ((F.coalesce("w_ct", F.lit(0.0)) + 1)
                    / (F.coalesce("w_c", F.lit(0.0)) + F.lit(v))).alias("likelihood")))
    return out


def label_index_of(rows: DataFrame) -> DataFrame:
    counts = rows.groupBy("class").agg(F.count(F.lit(1)).alias("n"))
    return sm.label_indexer().transform(counts).select("class", "label", "n")


# ---------------------------------------------------------------- training jobs

def fit_recipe(spark: SparkSession, data_dir: str, name: str, rows: DataFrame | None = None,
               **kwargs) -> tuple[PipelineModel, DataFrame]:
    rows = rows if rows is not None else corpus(spark, data_dir)
    model = sm.fit(recipes(spark, data_dir)[name], rows.where(F.col("split") == "train"), **kwargs)
    return model, rows


def serving_model(spark: SparkSession, data_dir: str, name: str) -> PipelineModel:
    """The saved model of a recipe; it is trained first if there is none for the
    corpus as it is now."""
    model, _ = sm.serving_model(model_path(spark, data_dir, name), corpus(spark, data_dir), recipes(spark, data_dir)[name])
    return model


def side_by_side[T](spark: SparkSession, job: Callable[[str], T], names: Iterable[str]) -> dict[str, T]:
    """What ``job`` returns for each recipe name, with a few of them run at a time.

    A solver's many short steps leave most cores idle; the texts of another recipe are
    counted there.
    """
    names = sorted(names)
    # Each thread needs its own copy of the caller's job properties.
    jobs = [inheritable_thread_target(spark)(lambda name=name: job(name)) for name in names]
    with ThreadPoolExecutor(TRAINED_AT_ONCE) as pool:
        return dict(zip(names, pool.map(lambda run: run(), jobs)))


def serving_models(spark: SparkSession, data_dir: str) -> dict[str, PipelineModel]:
    """The saved model of every recipe, by name."""
    return side_by_side(spark, lambda name: serving_model(spark, data_dir, name), recipes(spark, data_dir))


def _scores(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return sm.score(model, rows, ["row_no", "split"])


def train_job(spark: SparkSession, data_dir: str, name: str, model_name: str | None = None,
              rows: DataFrame | None = None, **kwargs) -> DataFrame:
    """Fit a recipe on the training split, save it (overwriting), write the
    accuracy table and return it: split, n, accuracy.

    The fit, the fingerprint and the scores each read all rows. Given ``rows`` may come from
    joins, so they are worked out once and kept until then. They are kept on disk: memory is
    for the term counts, which a fit reads far more often.
    """
    kept = rows.persist(StorageLevel.DISK_ONLY) if rows is not None and not rows.is_cached else None
    try:
        model, rows = fit_recipe(spark, data_dir, name, rows, **kwargs)
        trained_on = sm.corpus_fingerprint(rows, recipes(spark, data_dir)[name])
        sm.save(model, model_path(spark, data_dir, model_name or name), trained_on)
        acc = sm.accuracy_by_split(_scores(model, rows))
        out = results_path(spark, data_dir, f"accuracy_{model_name or name}")
        acc.write.mode("overwrite").parquet(out)
    finally:
        if kept is not None:
            kept.unpersist()
    return spark.read.parquet(out).select("split", "n", "accuracy")


def train_naive_bayes_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_job(spark, data_dir, "naive_bayes")


def train_lr_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_job(spark, data_dir, "lr")


def train_ngrams_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_job(spark, data_dir, "ngrams")


def _recipe_scores(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    scored = _scores(serving_model(spark, data_dir, name), corpus(spark, data_dir))
    return scored.select("row_no", "split", "p_negative", "prediction")


def nb_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recipe_scores(spark, data_dir, "naive_bayes")


def lr_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recipe_scores(spark, data_dir, "lr")


def ngram_lr_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return _recipe_scores(spark, data_dir, "ngrams")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = corpus(spark, data_dir).persist()

    def accuracy(name: str) -> DataFrame:
        model, _ = fit_recipe(spark, data_dir, name, rows)
        acc = sm.accuracy_by_split(_scores(model, rows))
        out = results_path(spark, data_dir, f"comparison_{name}")
        acc.write.mode("overwrite").parquet(out)
        return spark.read.parquet(out).select(F.lit(name).alias("recipe"), "split", "n", "accuracy")

    parts = side_by_side(spark, accuracy, recipes(spark, data_dir))
    rows.unpersist()
    return reduce(DataFrame.unionByName, parts.values())


def model_save_load_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    model, rows = fit_recipe(spark, data_dir, "naive_bayes")
    path = model_path(spark, data_dir, "naive_bayes")
    sm.save(model, path)
    loaded = sm.load(path)
    valid = rows.where(F.col("split") == "validation")
    return _scores(loaded, valid).select("row_no", "p_negative", "prediction")


def nb_with_blocklist_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    model, rows = fit_recipe(spark, data_dir, "naive_bayes", blocklist=True)
    path = model_path(spark, data_dir, "naive_bayes_blocklist")
    sm.save(model, path)
    loaded = sm.load(path)
    return sm.accuracy_by_split(_scores(loaded, rows)).select("split", "n", "accuracy")


HASHED_FEATURES = 1 << 16


def hashed_nb_model(spark: SparkSession, data_dir: str) -> DataFrame:
    model, rows = fit_recipe(spark, data_dir, "naive_bayes", hashed_features=HASHED_FEATURES)
    return sm.accuracy_by_split(_scores(model, rows)).select("split", "n", "accuracy")


def lr_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """recipe, feature_index (-1 for the intercept), term, coefficient of both
    logistic recipes. The coefficients are the fitted model's own vector."""
    out = []
    for name, recipe in sorted(recipes(spark, data_dir).items()):
        if recipe.classifier != "logistic":
            continue
        model = serving_model(spark, data_dir, name)
        vocab = sm.vocabulary(model)
        lr = model.stages[-1]
        coef = lr.coefficients.toArray().tolist()
        out += [(name, -1, None, float(lr.intercept))]
        out += [(name, i, vocab[i] if i < len(vocab) else None, float(c)) for i, c in enumerate(coef)]
    return spark.createDataFrame(out, "recipe string, feature_index int, term string, coefficient double")


def lr_fit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    model, _ = fit_recipe(spark, data_dir, "lr")
    history = model.stages[-1].summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)],
                                 "iteration int, loss double")
