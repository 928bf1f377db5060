"""article_mart: a Spark-native mart for the tone of news article collections.

The package ingests raw article exports, cleans their text and publication times,
labels every article positive, negative or neutral from a fixed twenty-word
lexicon, publishes a Parquet star schema (a date dimension, a source dimension and
an article fact partitioned by year and month), registers it in the Spark catalog
and answers summary queries over it.  Everything is expressed with built-in
DataFrame and SQL operations so that Catalyst can prune, push down and
pipeline the work.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
