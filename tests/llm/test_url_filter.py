"""URL verdicts: parts and rules against plain Python, and what the models learn."""

from __future__ import annotations

import random
import re

from murmurate.llm.url_filter import judge_urls

ALLOW, BLOCK = ["example.net/en/", "org/fr/"], ["net/", "example.com/de/"]


def plain_parts(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.split("[/?#]", rest, maxsplit=1)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.split("[?#]", rest[len(host):], maxsplit=1)[0]


def plain_rule(host, path):
    fitting = [rule for rule in ALLOW + BLOCK
               if f".{host}".endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])]
    return max(fitting, key=len, default=None)


def test_parts_and_rules(spark):
    urls = [None, "", "no scheme/net/", "http://net/", "http://a.NET/en/x", "https://Example.net/en/", "http://example.net/EN/",
            "x://www.example.net/en/?a#b", "http://example.net?/en/", "http://a.org/fr/é", "http://aorg/fr/", "http://org",
            "http://example.com/de/1", "http://example.com/de", "http://u:p@ÀB.com:80/a\nb?c", "a://b://c/d", "http://", "://net/"]
    pages = spark.createDataFrame([(i, url, 1, 2) for i, url in enumerate(urls * 2)], "page_id long, url string, text int, gram int")
    rows = judge_urls(pages, ALLOW, BLOCK).collect()
    assert len(rows) == len(urls) * 2
    for row in rows:
        host, path = plain_parts(urls[row.page_id % len(urls)])
        assert (row.host, row.path, row.rule) == (host, path, plain_rule(host, path))
        assert row.verdict == ("allow" if row.rule in ALLOW else "block") if row.rule else row.verdict in ("allow", "block")


def test_undecided_urls_follow_the_urls_they_resemble(spark):
    draw = random.Random(2)
    make = lambda good: "/".join(draw.choice(["garden", "recipe", "history"] if good else ["casino", "xxbet", "pills"]) for _ in range(4))
    urls = [f"http://a.org/fr/{make(True)}/{i}" for i in range(150)] + [f"http://a.net/{make(False)}/{i}" for i in range(150)]
    new = [(f"http://b.info/{make(good)}", good) for good in (True, False) for _ in range(40)]
    pages = spark.createDataFrame(list(enumerate([*urls, *(url for url, _ in new)])), "page_id long, url string")
    verdicts = {row.page_id: row.verdict for row in judge_urls(pages, ALLOW, BLOCK).collect()}
    right = sum((verdicts[300 + i] == "allow") == good for i, (_, good) in enumerate(new))
    assert right >= 72


def test_the_models_read_queries_fragments_and_urls_without_a_scheme(spark):
    draw = random.Random(5)
    make = lambda good: "-".join(draw.choice(["garden", "recipe", "history"] if good else ["casino", "xxbet", "pills"]) for _ in range(4))
    urls = [f"http://{host}/go{mark}{make(good)}-{i}" for i in range(100) for mark in "?#"
            for host, good in (("a.org/fr", True), ("a.net", False))]
    new = [(start + make(good), good) for good in (True, False) for start in ("http://b.info/go?", "http://b.info/go#", "b.info/go?")
           for _ in range(20)]
    pages = spark.createDataFrame(list(enumerate([*urls, *(url for url, _ in new)])), "page_id long, url string")
    verdicts = {row.page_id: row.verdict for row in judge_urls(pages, ALLOW, BLOCK).collect()}
    right = sum((verdicts[len(urls) + i] == "allow") == good for i, (_, good) in enumerate(new))
    assert right >= 108


def test_nothing_to_learn_from(spark):
    pages = spark.createDataFrame([(1, "http://a.com/x"), (2, "http://b.net/")], "page_id long, url string")
    assert {row.page_id: row.verdict for row in judge_urls(pages, ALLOW, BLOCK).collect()} == {1: "allow", 2: "block"}
    assert judge_urls(pages.limit(0), ALLOW, BLOCK).count() == 0
