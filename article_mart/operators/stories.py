"""Story clusters and outlet groups: articles or outlets linked through shared stories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from article_mart.functions.sentiment import labelled_sql, with_sentiment
from article_mart.functions.text import whitespace_class
from article_mart.operators.graph import connected_components, with_component_sizes
from article_mart.operators.star import source_key


def title_key(title="title"):
    """Title with full Unicode lowercasing and whitespace runs collapsed to one space."""
    c = F.col(title) if isinstance(title, str) else title
    return F.regexp_replace(F.lower(c), whitespace_class() + "+", " ")


def story_clusters(articles: DataFrame) -> DataFrame:
    """Every article's cluster: linked by equal url or equal title key, transitively.

    Returns id, cluster_id (smallest id in the cluster) and cluster_size; an
    article without links is its own cluster of size 1.
    """
    by_url = articles.where(F.col("url").isNotNull()).select(
        F.col("id").alias("item"), F.concat(F.lit("u:"), F.col("url")).alias("group")
    )
    by_title = articles.where(F.col("title").isNotNull()).select(
        F.col("id").alias("item"), F.concat(F.lit("t:"), title_key()).alias("group")
    )
    components = connected_components(by_url.unionByName(by_title))
    every = articles.select(F.col("id").alias("item")).join(components, "item", "left").select(
        F.col("item").alias("id"), F.coalesce(F.col("component"), F.col("item")).alias("cluster_id")
    )
    return with_component_sizes(every, "cluster_id", "cluster_size").select(
        "id", "cluster_id", "cluster_size"
    )


def source_similarity_graph(articles: DataFrame) -> DataFrame:
    """Outlets linked when they carry the same url, grouped transitively.

    Returns source_id, group_id (smallest slug in the group), group_size and
    shared_urls (distinct urls the slug shares with any other slug).
    """
    pairs = (
        articles.where(F.col("url").isNotNull())
        .select(source_key().alias("item"), F.col("url").alias("group"))
        .distinct()
    )
    components = connected_components(pairs)
    every = articles.select(source_key().alias("item")).distinct()
    grouped = every.join(components, "item", "left").select(
        F.col("item").alias("source_id"), F.coalesce(F.col("component"), F.col("item")).alias("group_id")
    )
    sized = with_component_sizes(grouped, "group_id", "group_size")
    shared = pairs.groupBy("group").agg(F.count(F.lit(1)).alias("_sources")).where(F.col("_sources") >= 2)
    shared_per_source = (
        pairs.join(shared, "group", "left_semi")
        .groupBy(F.col("item").alias("source_id"))
        .agg(F.count(F.lit(1)).alias("shared_urls"))
    )
    return sized.join(shared_per_source, "source_id", "left").select(
        "source_id",
        "group_id",
        "group_size",
        F.coalesce(F.col("shared_urls"), F.lit(0)).cast("long").alias("shared_urls"),
    )


def syndication_flow(articles: DataFrame) -> DataFrame:
    """Which outlets publish shared stories first, who follows, how much later and with another tone.

    Each outlet counts once a story (url), with its earliest article.  Articles without
    a url, slug or publication time take no part.
    """
    dated = articles.where("url IS NOT NULL AND source_id IS NOT NULL AND published_at IS NOT NULL")
    versions = (
        with_sentiment(dated)
        .groupBy("url", "source_id")
        .agg(F.min(F.struct("published_at", "id", "sentiment")).alias("version"))
        .select("url", F.struct("version.published_at", "source_id", "version.sentiment").alias("version"))
        .withColumn("first", F.min("version").over(Window.partitionBy("url")))
        .where("version.source_id <> first.source_id")
    )
    return versions.groupBy(F.col("first.source_id").alias("first_source"), F.col("version.source_id").alias("follower")).agg(
        F.count("*").alias("stories"),
        (F.avg(F.expr("timestampdiff(MICROSECOND, first.published_at, version.published_at)")) / 3.6e9).alias("mean_lag_hours"),
        F.count_if(F.expr("version.sentiment <> first.sentiment")).alias("label_changes"),
    )


SYNDICATION_FLOW_SQL = (
    "WITH labelled AS (" + labelled_sql("db_articles") + "), versions AS (SELECT * FROM labelled "
    "WHERE url IS NOT NULL AND source_id IS NOT NULL AND published_at IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY url, source_id ORDER BY published_at, id) = 1), "
    "firsts AS (SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY url ORDER BY published_at, source_id) = 1) "
    "SELECT f.source_id AS first_source, v.source_id AS follower, count(*) AS stories, "
    "avg(epoch_us(v.published_at) - epoch_us(f.published_at)) / 3.6e9 AS mean_lag_hours, "
    "count(*) FILTER (WHERE v.sentiment <> f.sentiment) AS label_changes "
    "FROM versions v JOIN firsts f ON f.url = v.url AND f.source_id <> v.source_id GROUP BY 1, 2"
)


def _components_sql():
    ws = whitespace_class()
    key = f"regexp_replace(lower(replace(title, 'İ', 'i̇')), '{ws}+', ' ', 'g')"
    stories = (
        "WITH RECURSIVE keyed AS (SELECT id, url, " + key + " AS tkey FROM db_articles), "
        "edges AS (SELECT a.id AS src, b.id AS dst FROM keyed a JOIN keyed b ON a.url = b.url "
        "UNION SELECT a.id, b.id FROM keyed a JOIN keyed b ON a.tkey = b.tkey "
        "UNION SELECT id, id FROM keyed), "
        "reach(src, dst) AS (SELECT src, dst FROM edges UNION "
        "SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src) "
        "SELECT src AS id, min(dst) AS cluster_id, count(DISTINCT dst) AS cluster_size "
        "FROM reach GROUP BY src"
    )
    outlets = (
        "WITH RECURSIVE pairs AS (SELECT DISTINCT coalesce(source_id, 'unknown') AS s, url "
        "FROM db_articles WHERE url IS NOT NULL), "
        "edges AS (SELECT a.s AS src, b.s AS dst FROM pairs a JOIN pairs b ON a.url = b.url "
        "UNION SELECT DISTINCT coalesce(source_id, 'unknown'), coalesce(source_id, 'unknown') "
        "FROM db_articles), "
        "reach(src, dst) AS (SELECT src, dst FROM edges UNION "
        "SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src), "
        "shared AS (SELECT url FROM pairs GROUP BY url HAVING count(*) >= 2) "
        "SELECT src AS source_id, min(dst COLLATE \"binary\") AS group_id, count(DISTINCT dst) AS group_size, "
        "(SELECT count(*) FROM pairs p WHERE p.s = src AND p.url IN (SELECT url FROM shared)) "
        "AS shared_urls FROM reach GROUP BY src"
    )
    return stories, outlets


# Reference SQL (DuckDB) of both components, by recursive reachability over
# db_articles (quadratic in component size; for checking small tables).
STORY_CLUSTERS_SQL, SOURCE_SIMILARITY_GRAPH_SQL = _components_sql()
