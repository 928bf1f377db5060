"""Sentiment summaries: label counts grouped by time, source or author.

Each summary is one aggregation with map-side partial counts, so a hot group
(one outlet with a third of all articles) is pre-aggregated in every task before
the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from article_mart.functions.sentiment import LABELLED_ARTICLES_SQL, LABELS, with_sentiment
from article_mart.operators.ordering import with_positions
from article_mart.operators.star import (
    display_name,
    smallest_real_name,
    source_key,
    source_label,
    with_date_parts,
)


def label_counts(sentiment: str = "sentiment") -> list[Column]:
    """positive, negative, neutral and articles aggregates."""
    s = F.col(sentiment)
    return [F.count_if(s == lab).alias(lab) for lab in LABELS] + [
        F.count(F.lit(1)).alias("articles")
    ]


def _prepared(articles: DataFrame) -> DataFrame:
    return with_sentiment(with_date_parts(articles))


def distribution(articles: DataFrame) -> DataFrame:
    """Count and share of each label that occurs."""
    counts = with_sentiment(articles).groupBy("sentiment").agg(F.count(F.lit(1)).alias("articles"))
    total = F.sum("articles").over(Window.partitionBy())
    return counts.select("sentiment", "articles", (F.col("articles") / total).alias("share"))


def by_day(articles: DataFrame) -> DataFrame:
    """Label counts per publication date; undated articles form the NULL group."""
    return (
        _prepared(articles)
        .groupBy(F.col("published_date").alias("date_key"))
        .agg(*label_counts())
    )


def by_month(articles: DataFrame) -> DataFrame:
    """Label counts per publication year and month; undated articles form the NULL group."""
    return _prepared(articles).groupBy("published_year", "published_month").agg(*label_counts())


def by_year(articles: DataFrame) -> DataFrame:
    """Label counts per publication year; undated articles form the NULL group."""
    return _prepared(articles).groupBy("published_year").agg(*label_counts())


def by_hour(articles: DataFrame) -> DataFrame:
    """Label counts per UTC hour of publication, dated articles only."""
    dated = with_sentiment(articles.where(F.col("published_at").isNotNull()))
    return dated.groupBy(F.hour("published_at").alias("hour")).agg(*label_counts())


def by_weekday(articles: DataFrame) -> DataFrame:
    """ISO weekday 1 = Monday ... 7 = Sunday."""
    dated = with_sentiment(articles.where(F.col("published_at").isNotNull()))
    weekday = ((F.dayofweek("published_at") + 5) % 7 + 1).alias("weekday")
    return dated.groupBy(weekday).agg(*label_counts())


def by_source(articles: DataFrame) -> DataFrame:
    """Counts per slug with one display name, in one aggregation (no join)."""
    labelled = with_sentiment(articles)
    sid = source_key()
    return (
        labelled.groupBy(sid.alias("source_id"))
        .agg(smallest_real_name(source_label()).alias("_name"), *label_counts())
        .select(
            "source_id",
            display_name(F.col("_name"), F.col("source_id")).alias("source_name"),
            *LABELS,
            "articles",
        )
    )


def by_source_name(articles: DataFrame) -> DataFrame:
    """Label counts per stored outlet name (NULL as 'Unknown'), compared exactly."""
    return with_sentiment(articles).groupBy(source_label().alias("source_name")).agg(*label_counts())


def by_source_month(articles: DataFrame) -> DataFrame:
    """Label counts per slug and publication month."""
    return (
        _prepared(articles)
        .groupBy(source_key().alias("source_id"), "published_year", "published_month")
        .agg(*label_counts())
    )


def top_sources(articles: DataFrame, k: int = 10) -> DataFrame:
    """The k slugs with the most articles (ties by slug), with label counts."""
    per_source = with_sentiment(articles).groupBy(source_key().alias("source_id")).agg(*label_counts())
    ranked = per_source.orderBy(F.col("articles").desc(), F.col("source_id").asc()).limit(k)
    order = Window.orderBy(F.col("articles").desc(), F.col("source_id").asc())
    return ranked.select(
        F.row_number().over(order).alias("rank"),
        "source_id",
        "articles",
        "positive",
        "negative",
        "neutral",
    )


def positive_share_rank(articles: DataFrame) -> DataFrame:
    """Every slug ranked by positive share (competition ranking, 1,1,3)."""
    per_source = with_sentiment(articles).groupBy(source_key().alias("source_id")).agg(*label_counts())
    share = F.col("positive") / F.col("articles")
    scored = per_source.select(
        "source_id",
        "articles",
        share.alias("positive_share"),
        ((F.col("positive") - F.col("negative")) / F.col("articles")).alias("net_score"),
    )
    # Positions come from a distributed sort; outlets with equal shares take the first of theirs.
    placed = with_positions(scored, [F.desc("positive_share")], "_position")
    ranks = placed.groupBy("positive_share").agg(F.min("_position").cast("int").alias("rank"))
    return placed.join(ranks, "positive_share").select(*scored.columns, "rank")


def rollup(articles: DataFrame) -> DataFrame:
    """Counts at year-month-source, year-month, year and overall in one result.

    Articles are counted once, at the finest level; the other levels add those
    counts up.  The grouping id tells a rolled-up NULL from an undated article's NULL.
    """
    keys = ["published_year", "published_month", "source_id"]
    finest = _prepared(articles).withColumn("source_id", source_key()).groupBy(*keys).agg(*label_counts())
    grouped = finest.rollup(*keys).agg(
        F.grouping_id().alias("_gid"), *[F.sum(c).alias(c) for c in (*LABELS, "articles")]
    )
    level = (
        F.when(F.col("_gid") == 0, "year_month_source")
        .when(F.col("_gid") == 1, "year_month")
        .when(F.col("_gid") == 3, "year")
        .otherwise("all")
    )
    return grouped.select(
        level.alias("level"),
        "published_year",
        "published_month",
        "source_id",
        *LABELS,
        "articles",
    )


def monthly_change(articles: DataFrame) -> DataFrame:
    """Per calendar month between the first and last dated month: counts,
    positive share and the change from the previous month (empty months are 0).
    """
    dated = _prepared(articles.where(F.col("published_at").isNotNull()))
    month = F.make_date("published_year", "published_month", F.lit(1))
    counts = dated.groupBy(month.alias("month")).agg(*label_counts())
    span = counts.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    months = span.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    filled = months.join(counts, "month", "left").na.fill(0, list(LABELS) + ["articles"])
    # One row per calendar month of the range: the window's single partition is
    # bounded by the calendar, not by the number of articles.
    prev = Window.orderBy("month")
    out = filled.select(
        F.year("month").alias("published_year"),
        F.month("month").alias("published_month"),
        *LABELS,
        "articles",
        F.when(F.col("articles") > 0, F.col("positive") / F.col("articles")).alias(
            "positive_share"
        ),
        *[(F.col(lab) - F.lag(lab).over(prev)).alias(f"delta_{lab}") for lab in LABELS],
    )
    return out


def rolling_7day(articles: DataFrame) -> DataFrame:
    """Trailing seven-day counts and positive share for every day in the range."""
    dated = with_sentiment(articles.where(F.col("published_at").isNotNull()))
    daily = dated.groupBy(F.to_date("published_at").alias("date_key")).agg(*label_counts())
    span = daily.agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("date_key"))
    filled = days.join(daily, "date_key", "left").na.fill(0, list(LABELS) + ["articles"])
    # One row per calendar day of the range (bounded by the calendar).
    trailing = Window.orderBy("date_key").rowsBetween(-6, 0)
    out = filled.select(
        "date_key",
        F.sum("articles").over(trailing).alias("articles_7d"),
        F.sum("positive").over(trailing).alias("positive_7d"),
        F.sum("negative").over(trailing).alias("negative_7d"),
    )
    return out.withColumn(
        "positive_share_7d",
        F.when(F.col("articles_7d") > 0, F.col("positive_7d") / F.col("articles_7d")),
    )


TRAILING_DAYS = 28
ANOMALY_SIGMAS = 3


def volume_anomalies(
    articles: DataFrame, keys=(), days: int = TRAILING_DAYS, sigmas: int = ANOMALY_SIGMAS
) -> DataFrame:
    """Days whose article count departs from the trailing ``days``-day pattern.

    A gap in the loads shows up as an unusually empty day, a doubled load or a
    burst of news as a spike.  Per group of ``keys`` (none: all articles; a
    NULL ``source_id`` key counts as 'unknown', as in the other reports),
    every calendar day from the first to the last dated article gets its count
    (0 when none).  The ``days`` days before it give a trailing mean and
    population standard deviation; a day is reported when that window is
    complete and not constant and the count lies at least ``sigmas``
    deviations from the mean.  The test is done in exact integer arithmetic
    (``(days*c - S)^2 >= sigmas^2 * (days*Q - S^2)`` with S and Q the sum and
    sum of squares of the window), so no rounding decides a borderline day.

    The filled grid has one row per group and calendar day, bounded by the
    calendar whatever the number of articles; the trailing window orders one
    group's days.
    """
    keys = list(keys)
    key_cols = [source_key().alias(k) if k == "source_id" else F.col(k) for k in keys]
    daily = (
        articles.where(F.col("published_at").isNotNull())
        .groupBy(*key_cols, F.to_date("published_at").alias("date_key"))
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    span = daily.groupBy(*keys).agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi"))
    grid = span.select(*keys, F.explode(F.sequence("lo", "hi")).alias("date_key"))
    filled = grid.join(daily, keys + ["date_key"], "left").na.fill(0, ["articles"])
    # Without keys the window's single partition holds one row per calendar day.
    trailing = Window.partitionBy(*keys).orderBy("date_key").rowsBetween(-days, -1)
    c = F.col("articles")
    stats = filled.select(
        *keys,
        "date_key",
        "articles",
        F.count(F.lit(1)).over(trailing).alias("_k"),
        F.sum(c).over(trailing).cast("long").alias("_s"),
        F.sum(c * c).over(trailing).cast("long").alias("_q"),
    )
    spread_num = F.lit(days) * F.col("_q") - F.col("_s") * F.col("_s")
    deviation = F.lit(days) * c - F.col("_s")
    flagged = stats.where(
        (F.col("_k") == days)
        & (spread_num > 0)
        & (deviation * deviation >= F.lit(sigmas * sigmas) * spread_num)
    )
    return flagged.select(
        *keys,
        "date_key",
        "articles",
        (F.col("_s") / F.lit(days)).alias("trailing_mean"),
        (F.sqrt(spread_num) / F.lit(days)).alias("trailing_stddev"),
        (deviation / F.sqrt(spread_num)).alias("z_score"),
    )


# Reference SQL (DuckDB) of the summaries above, over the table db_articles.
_L = "WITH labelled AS (" + LABELLED_ARTICLES_SQL + ")\n"
_COUNTS = (
    "count(*) FILTER (WHERE sentiment = 'positive') AS positive, "
    "count(*) FILTER (WHERE sentiment = 'negative') AS negative, "
    "count(*) FILTER (WHERE sentiment = 'neutral') AS neutral, "
    "count(*) AS articles"
)

SENTIMENT_DISTRIBUTION_SQL = (
    _L + "SELECT sentiment, count(*) AS articles, "
    "count(*) / sum(count(*)) OVER () AS share FROM labelled GROUP BY sentiment"
)
SENTIMENT_BY_DAY_SQL = (
    _L + f"SELECT CAST(published_at AS DATE) AS date_key, {_COUNTS} FROM labelled GROUP BY 1"
)
SENTIMENT_BY_MONTH_SQL = (
    _L + "SELECT CAST(year(published_at) AS INTEGER) AS published_year, "
    f"CAST(month(published_at) AS INTEGER) AS published_month, {_COUNTS} "
    "FROM labelled GROUP BY 1, 2"
)
SENTIMENT_BY_YEAR_SQL = (
    _L + f"SELECT CAST(year(published_at) AS INTEGER) AS published_year, {_COUNTS} "
    "FROM labelled GROUP BY 1"
)
SENTIMENT_BY_HOUR_SQL = (
    _L + f"SELECT CAST(hour(published_at) AS INTEGER) AS hour, {_COUNTS} FROM labelled "
    "WHERE published_at IS NOT NULL GROUP BY 1"
)
SENTIMENT_BY_WEEKDAY_SQL = (
    _L + f"SELECT CAST(isodow(published_at) AS INTEGER) AS weekday, {_COUNTS} FROM labelled "
    "WHERE published_at IS NOT NULL GROUP BY 1"
)
SENTIMENT_BY_SOURCE_SQL = (
    _L + "SELECT coalesce(source_id, 'unknown') AS source_id, "
    "CASE WHEN coalesce(source_id, 'unknown') = 'unknown' THEN 'Unknown' "
    "ELSE coalesce(min(coalesce(source_name, 'Unknown') COLLATE \"binary\") "
    "FILTER (WHERE coalesce(source_name, 'Unknown') <> 'Unknown'), 'Unknown') END AS source_name, "
    f"{_COUNTS} FROM labelled GROUP BY 1"
)
SENTIMENT_BY_SOURCE_NAME_SQL = (
    _L + f"SELECT coalesce(source_name, 'Unknown') AS source_name, {_COUNTS} "
    "FROM labelled GROUP BY 1"
)
SENTIMENT_BY_SOURCE_MONTH_SQL = (
    _L + "SELECT coalesce(source_id, 'unknown') AS source_id, "
    "CAST(year(published_at) AS INTEGER) AS published_year, "
    f"CAST(month(published_at) AS INTEGER) AS published_month, {_COUNTS} "
    "FROM labelled GROUP BY 1, 2, 3"
)
TOP_SOURCES_BY_VOLUME_SQL = (
    _L + "SELECT CAST(row_number() OVER (ORDER BY articles DESC, source_id COLLATE \"binary\") "
    "AS INTEGER) AS rank, source_id, articles, positive, negative, neutral FROM ("
    f"SELECT coalesce(source_id, 'unknown') AS source_id, {_COUNTS} FROM labelled GROUP BY 1) "
    "QUALIFY rank <= 10"
)
SOURCE_POSITIVE_SHARE_RANK_SQL = (
    _L + "SELECT source_id, articles, positive / articles AS positive_share, "
    "(positive - negative) / articles AS net_score, "
    "CAST(rank() OVER (ORDER BY positive / articles DESC) AS INTEGER) AS rank FROM ("
    f"SELECT coalesce(source_id, 'unknown') AS source_id, {_COUNTS} FROM labelled GROUP BY 1)"
)
SENTIMENT_ROLLUP_SQL = (
    _L + "SELECT CASE grouping(y, m, s) WHEN 0 THEN 'year_month_source' WHEN 1 THEN 'year_month' "
    "WHEN 3 THEN 'year' ELSE 'all' END AS level, y AS published_year, m AS published_month, "
    f"s AS source_id, {_COUNTS} FROM (SELECT *, CAST(year(published_at) AS INTEGER) AS y, "
    "CAST(month(published_at) AS INTEGER) AS m, coalesce(source_id, 'unknown') AS s "
    "FROM labelled) GROUP BY ROLLUP (y, m, s)"
)
MONTHLY_SENTIMENT_CHANGE_SQL = (
    _L + ", counts AS (SELECT date_trunc('month', published_at)::DATE AS month, "
    f"{_COUNTS} FROM labelled WHERE published_at IS NOT NULL GROUP BY 1), "
    "months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE "
    "AS month FROM counts) "
    "SELECT CAST(year(m.month) AS INTEGER) AS published_year, "
    "CAST(month(m.month) AS INTEGER) AS published_month, "
    "coalesce(positive, 0) AS positive, coalesce(negative, 0) AS negative, "
    "coalesce(neutral, 0) AS neutral, coalesce(articles, 0) AS articles, "
    "CASE WHEN coalesce(articles, 0) > 0 THEN positive / articles END AS positive_share, "
    "coalesce(positive, 0) - lag(coalesce(positive, 0)) OVER w AS delta_positive, "
    "coalesce(negative, 0) - lag(coalesce(negative, 0)) OVER w AS delta_negative, "
    "coalesce(neutral, 0) - lag(coalesce(neutral, 0)) OVER w AS delta_neutral "
    "FROM months m LEFT JOIN counts c USING (month) WINDOW w AS (ORDER BY m.month)"
)
ROLLING_7DAY_SENTIMENT_SQL = (
    _L + ", daily AS (SELECT CAST(published_at AS DATE) AS date_key, "
    f"{_COUNTS} FROM labelled WHERE published_at IS NOT NULL GROUP BY 1), "
    "days AS (SELECT unnest(generate_series(min(date_key), max(date_key), INTERVAL 1 DAY))::DATE "
    "AS date_key FROM daily), "
    "filled AS (SELECT d.date_key, coalesce(articles, 0) AS a, coalesce(positive, 0) AS p, "
    "coalesce(negative, 0) AS n FROM days d LEFT JOIN daily USING (date_key)) "
    "SELECT date_key, sum(a) OVER w AS articles_7d, sum(p) OVER w AS positive_7d, "
    "sum(n) OVER w AS negative_7d, "
    "CASE WHEN sum(a) OVER w > 0 THEN sum(p) OVER w / sum(a) OVER w END AS positive_share_7d "
    "FROM filled WINDOW w AS (ORDER BY date_key ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"
)

DAILY_VOLUME_ANOMALIES_SQL = (
    "WITH daily AS (SELECT CAST(published_at AS DATE) AS date_key, count(*) AS articles "
    "FROM db_articles WHERE published_at IS NOT NULL GROUP BY 1), "
    "days AS (SELECT unnest(generate_series(min(date_key), max(date_key), INTERVAL 1 DAY))::DATE "
    "AS date_key FROM daily), "
    "filled AS (SELECT d.date_key, coalesce(articles, 0) AS articles FROM days d "
    "LEFT JOIN daily USING (date_key)), "
    "stats AS (SELECT *, count(*) OVER w AS k, sum(articles) OVER w AS s, "
    "sum(articles * articles) OVER w AS q FROM filled "
    "WINDOW w AS (ORDER BY date_key ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)) "
    "SELECT date_key, articles, s / 28.0 AS trailing_mean, sqrt(28 * q - s * s) / 28.0 "
    "AS trailing_stddev, (28 * articles - s) / sqrt(28 * q - s * s) AS z_score FROM stats "
    "WHERE k = 28 AND 28 * q - s * s > 0 "
    "AND (28 * articles - s) * (28 * articles - s) >= 9 * (28 * q - s * s)"
)


GRAINS = {
    "day": ("date_key",),
    "month": ("published_year", "published_month"),
    "year": ("published_year",),
}


def star_sentiment_over_time(fact: DataFrame, dim_date: DataFrame, grain: str = "month") -> DataFrame:
    """Label counts from the published star by day, month or year.

    The fact is reduced to its date key and label before the join, so the
    year and month present on both sides do not clash; the date dimension has
    one row per date, so the left join keeps every fact row (undated ones form
    the NULL group).  Adaptive execution broadcasts the dimension when its
    runtime size is small.
    """
    keys = GRAINS[grain]
    dates = dim_date.select("date_key", "published_year", "published_month")
    joined = fact.select("date_key", "sentiment").join(dates, "date_key", "left")
    return joined.groupBy(*keys).agg(*label_counts())


def star_sentiment_by_source(fact: DataFrame, dim_source: DataFrame) -> DataFrame:
    """Label counts per slug from the published star, one display name each.

    The source dimension may carry several names per slug; it is first reduced
    to one row per slug, so the join cannot multiply fact rows.
    """
    names = dim_source.groupBy("source_id").agg(
        display_name(smallest_real_name(F.col("source_name")), F.col("source_id")).alias("source_name")
    )
    counts = fact.groupBy("source_id").agg(*label_counts())
    return counts.join(names, "source_id", "left").select(
        "source_id", "source_name", *LABELS, "articles"
    )
