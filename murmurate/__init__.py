"""Murmurate: trending hashtags and post sentiment on Spark.

Batch and streaming jobs over a feed of short posts: ingest raw JSON lines,
keep posts about tracked keywords, rank trending hashtags over sliding
windows, train and serve TF-IDF sentiment classifiers, and publish the
results as queryable tables.
"""

__version__ = "0.1.0"
