"""Per-article and per-author reports over the relational article table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from article_mart.functions.sentiment import (
    ARTICLE_TEXT_SQL,
    LABELLED_ARTICLES_SQL,
    LABELS,
    NEGATIVE_WORDS,
    POSITIVE_WORDS,
    label,
    labelled_sql,
    mask_label,
    with_lexicon_hits,
    with_sentiment,
    with_word_mask,
)
from article_mart.operators.ordering import lower_median
from article_mart.operators.star import source_key, with_date_parts


def lexicon_hit_counts(articles: DataFrame) -> DataFrame:
    """Distinct positive and negative lexicon words found in each article."""
    hits = with_lexicon_hits(articles.select("id", "title", "description", "content"))
    return hits.select(
        F.col("id").cast("long").alias("article_id"),
        F.col("positive_hits").cast("int"),
        F.col("negative_hits").cast("int"),
    )


def classify(articles: DataFrame) -> DataFrame:
    """The lexicon label of every article."""
    hits = with_lexicon_hits(articles.select("id", "title", "description", "content"))
    return hits.select(
        F.col("id").cast("long").alias("article_id"),
        label("positive_hits", "negative_hits").alias("sentiment"),
    )


def author_activity(articles: DataFrame) -> DataFrame:
    """Per stored author value: volume, outlets, first and last publication, labels."""
    authored = with_sentiment(articles.where(F.col("author").isNotNull()))
    return authored.groupBy("author").agg(
        F.count(F.lit(1)).alias("articles"),
        F.countDistinct(source_key()).alias("sources"),
        F.min("published_at").alias("first_published"),
        F.max("published_at").alias("last_published"),
        *[F.count_if(F.col("sentiment") == lab).alias(lab) for lab in LABELS],
    )


MIN_AUTHOR_ARTICLES = 5


def author_tone_vs_outlet(articles: DataFrame, min_articles: int = MIN_AUTHOR_ARTICLES) -> DataFrame:
    """Per author and slug: the author's label shares next to the slug's own.

    A byline whose positive share departs far from its outlet's is either a
    columnist with a tone of their own or a sign that the lexicon reads one
    writer's style as sentiment.  Only authors with at least ``min_articles``
    articles at the slug are listed; the slug's totals count every article,
    those without an author too.  One aggregation per (slug, author) with
    map-side partial counts; the slug totals are window sums over that small
    table, so there is no second pass over the text and no join.
    """
    labelled = with_sentiment(
        articles.select(source_key().alias("source_id"), "author", "title", "description", "content")
    )
    per_author = labelled.groupBy("source_id", "author").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"),
    )
    # Rows per slug: its distinct authors, not its articles.
    outlet = Window.partitionBy("source_id")
    with_outlet = per_author.select(
        "*",
        F.sum("articles").over(outlet).cast("long").alias("source_articles"),
        F.sum("positive").over(outlet).cast("long").alias("_source_positive"),
    ).where(F.col("author").isNotNull() & (F.col("articles") >= min_articles))
    share = F.col("positive") / F.col("articles")
    source_share = F.col("_source_positive") / F.col("source_articles")
    return with_outlet.select(
        "source_id",
        "author",
        "articles",
        share.alias("positive_share"),
        (F.col("negative") / F.col("articles")).alias("negative_share"),
        "source_articles",
        source_share.alias("source_positive_share"),
        (share - source_share).alias("positive_share_gap"),
    )


def top_authors_per_source(articles: DataFrame, k: int = 3) -> DataFrame:
    """The k most prolific authors of each slug (ties by author).

    The ``row_number() <= k`` filter lets Spark apply a per-group limit before
    the window's shuffle, so each task forwards at most k authors per slug.
    """
    counts = (
        articles.where(F.col("author").isNotNull())
        .groupBy(source_key().alias("source_id"), "author")
        .agg(F.count(F.lit(1)).alias("articles"))
    )
    order = Window.partitionBy("source_id").orderBy(F.col("articles").desc(), F.col("author"))
    ranked = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("source_id", "rank", "author", "articles")


def _lexicon_entries_sql() -> str:
    """SQL list of (word, polarity, bit) structs, bit i standing for lexicon word i."""
    words = POSITIVE_WORDS + NEGATIVE_WORDS
    return ", ".join(
        f"named_struct('word', '{w}', 'polarity', "
        f"'{'positive' if w in POSITIVE_WORDS else 'negative'}', 'bit', {1 << i})"
        for i, w in enumerate(words)
    )


def lexicon_word_frequency(articles: DataFrame) -> DataFrame:
    """Per lexicon word: articles containing it and their label split.

    Each article gets a 20-bit mask of the words it contains; one aggregation
    counts articles per mask, a table of at most a few thousand rows whatever
    the data size.  The label follows from the mask alone, so the text is
    read once.  That small table is then expanded to one row per word, and
    joined to the fixed list of twenty words so that every word appears even
    with zero articles.
    """
    text = articles.select("title", "description", "content")
    per_mask = (
        with_word_mask(text)
        .groupBy("word_mask")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("sentiment", mask_label("word_mask"))
    )
    entries = _lexicon_entries_sql()
    lexicon = articles.sparkSession.range(1).select(F.expr(f"inline(array({entries}))"))
    hits = per_mask.select("word_mask", "sentiment", "n", F.expr(f"inline(array({entries}))"))
    hits = hits.where(F.col("word_mask").bitwiseAND(F.col("bit")) != 0)
    counts = hits.groupBy("word").agg(
        F.sum("n").alias("articles"),
        *[F.sum(F.when(F.col("sentiment") == lab, F.col("n")).otherwise(0)).alias(lab) for lab in LABELS],
    )
    return (
        F.broadcast(lexicon)
        .join(counts, "word", "left")
        .select(
            "word",
            "polarity",
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("articles",) + LABELS],
        )
    )


def lexicon_word_candidates(articles: DataFrame) -> DataFrame:
    """Labels of the articles that use each word the lexicon does not cover.

    A word is a run of letters and their combining marks.  A word that contains a
    lexicon word is left out, as it counts already.
    """
    covered = "|".join(POSITIVE_WORDS + NEGATIVE_WORDS)
    words = (
        with_sentiment(articles)
        .select("sentiment", F.expr(f"lower({ARTICLE_TEXT_SQL})").alias("text"))
        .select("sentiment", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0)))).alias("word"))
        .where(~F.col("word").rlike(covered))
    )
    labels = {name: F.count_if(F.col("sentiment") == name) for name in ("positive", "negative", "neutral")}
    counts = words.groupBy("word").agg(F.count("*").alias("articles"), *[n.alias(name) for name, n in labels.items()])
    return counts.withColumn("tone", (F.col("positive") - F.col("negative")) / F.col("articles"))


def trending_words(articles: DataFrame, most: int = 20) -> DataFrame:
    """For each month the words whose share of the articles rose most against the month before.

    Months without articles in the month before are left out, and so are words that did
    not rise.  Ties go to the smaller word.  Shares are compared as exact fractions.
    """
    month = F.year("published_at") * 12 + F.month("published_at") - 1
    dated = articles.where("published_at IS NOT NULL").select(month.alias("month"), F.expr(f"lower({ARTICLE_TEXT_SQL})").alias("text"))
    totals = dated.groupBy("month").agg(F.count("*").alias("all"))
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0)))
    uses = dated.select("month", F.explode(words).alias("word")).groupBy("month", "word").agg(F.count("*").alias("articles"))
    before = lambda rows, **names: rows.select((F.col("month") + 1).alias("month"), *[c for c in rows.columns if c == "word"], *[F.col(c).alias(n) for c, n in names.items()])
    compared = (
        uses.join(totals.join(before(totals, all="all_before"), "month"), "month")
        .join(before(uses, articles="articles_before"), ["month", "word"], "left")
        .withColumn("articles_before", F.coalesce("articles_before", F.lit(0)))
    )
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    # All words of a month have the same denominator.
    compared = compared.withColumn("gain", wide("articles") * wide("all_before") - wide("articles_before") * wide("all"))
    best = Window.partitionBy("month").orderBy(F.desc("gain"), "word")
    return (
        compared.where("gain > 0")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= most)
        .withColumn("share", F.col("articles") / F.col("all"))
        .select(
            F.floor(F.col("month") / 12).cast("int").alias("published_year"),
            (F.col("month") % 12 + 1).cast("int").alias("published_month"),
            "rank",
            "word",
            "articles",
            "share",
            (F.col("share") - F.col("articles_before") / F.col("all_before")).alias("rise"),
        )
    )


def source_lexicon_drift(articles: DataFrame) -> DataFrame:
    """Per slug, publication month and lexicon word: how many of the month's
    articles contain the word, their share, and the change in that share since
    the slug's previous month with articles.

    A shift in one outlet's wording moves its labels without any change in what
    it reports; this table shows which words drive such a shift.  One
    aggregation per (slug, year, month) counts the articles holding each of the
    twenty words, with map-side partial counts, so a hot outlet is
    pre-aggregated in every task; the counts are then unpivoted to one row per
    word.  The window orders only one slug's months for one word.  Undated
    articles form their own group, with no change.
    """
    words = POSITIVE_WORDS + NEGATIVE_WORDS
    keyed = with_date_parts(
        articles.select(
            source_key().alias("source_id"), "published_at", "title", "description", "content"
        )
    )
    counts = (
        with_word_mask(keyed)
        .groupBy("source_id", "published_year", "published_month")
        .agg(
            F.count(F.lit(1)).alias("articles"),
            *[
                F.count_if(F.col("word_mask").bitwiseAND(F.lit(1 << i)) != 0).alias(f"_w{i}")
                for i in range(len(words))
            ],
        )
    )
    entries = ", ".join(
        f"named_struct('word', '{w}', 'polarity', "
        f"'{'positive' if w in POSITIVE_WORDS else 'negative'}', 'articles_with_word', _w{i})"
        for i, w in enumerate(words)
    )
    per_word = counts.select(
        "source_id",
        "published_year",
        "published_month",
        "articles",
        F.expr(f"inline(array({entries}))"),
    ).withColumn("share", F.col("articles_with_word") / F.col("articles"))
    previous = Window.partitionBy("source_id", "word").orderBy(
        F.col("published_year").asc_nulls_last(), F.col("published_month").asc_nulls_last()
    )
    return per_word.select(
        "source_id",
        "published_year",
        "published_month",
        "word",
        "polarity",
        "articles_with_word",
        "articles",
        "share",
        F.when(
            F.col("published_year").isNotNull(),
            F.col("share") - F.lag("share").over(previous),
        ).alias("share_change"),
    )


def neutral_label_breakdown(articles: DataFrame) -> DataFrame:
    """Per slug: why its articles are neutral.

    A neutral label means either that no lexicon word occurs in the text at all
    or that positive and negative words occur equally often.  The first kind
    says the twenty-word list does not reach how the outlet writes; the second
    that the outlet's text is mixed.  One aggregation with map-side partial
    counts.
    """
    hits = with_lexicon_hits(
        articles.select(source_key().alias("source_id"), "title", "description", "content")
    )
    p, n = F.col("positive_hits"), F.col("negative_hits")
    counts = hits.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(p == n).alias("neutral"),
        F.count_if((p == 0) & (n == 0)).alias("no_lexicon_word"),
        F.count_if((p == n) & (p > 0)).alias("tied"),
    )
    return counts.withColumn("no_lexicon_share", F.col("no_lexicon_word") / F.col("articles"))


def headline_label_agreement(articles: DataFrame) -> DataFrame:
    """Per slug: how often the headline alone gets the label of the whole text.

    Readers often see only the headline; an outlet whose headlines read
    positive over negative bodies (or the reverse) shows up with many
    opposite labels.  Both labels come from the same lexicon rule, the
    headline's over the title alone (a missing title is neutral).
    """
    labelled = with_sentiment(
        with_sentiment(
            articles.select(source_key().alias("source_id"), "title", "description", "content"),
            "coalesce(title, '')",
            "headline_sentiment",
        )
    )
    h, s = F.col("headline_sentiment"), F.col("sentiment")
    opposite = ((h == "positive") & (s == "negative")) | ((h == "negative") & (s == "positive"))
    counts = labelled.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(h == s).alias("same_label"),
        F.count_if(opposite).alias("opposite_label"),
        F.count_if((h == "neutral") & (s != "neutral")).alias("headline_neutral_only"),
    )
    return counts.withColumn("agreement", F.col("same_label") / F.col("articles"))


def publish_to_load_lag(articles: DataFrame) -> DataFrame:
    """Per slug: hours from publication to insert, with the exact lower median."""
    dated = articles.where(F.col("published_at").isNotNull()).select(
        source_key().alias("source_id"),
        (
            (F.unix_micros("created_at") - F.unix_micros(F.col("published_at").cast("timestamp")))
            / F.lit(3_600_000_000.0)
        ).alias("lag_hours"),
    )
    stats = dated.groupBy("source_id").agg(
        F.count(F.lit(1)).alias("articles"),
        F.min("lag_hours").alias("min_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
        F.count_if(F.col("lag_hours") > 48).alias("late_articles"),
    )
    medians = lower_median(dated, "source_id", "lag_hours", "median_lag_hours")
    return stats.join(medians, "source_id").select(
        "source_id",
        "articles",
        "min_lag_hours",
        "median_lag_hours",
        "max_lag_hours",
        "late_articles",
    )


def title_length_by_sentiment(articles: DataFrame) -> DataFrame:
    """Headline and body lengths (code points, NULL as 0) per label."""
    labelled = with_sentiment(articles)
    title_chars = F.coalesce(F.char_length("title"), F.lit(0))
    content_chars = F.coalesce(F.char_length("content"), F.lit(0))
    return labelled.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("articles"),
        F.avg(title_chars).alias("avg_title_chars"),
        F.avg(content_chars).alias("avg_content_chars"),
        F.max(content_chars).cast("long").alias("max_content_chars"),
        F.count_if(F.col("title").isNull()).alias("null_titles"),
    )


def fact_partition_inventory(articles: DataFrame) -> DataFrame:
    """Year-month folders of the fact with row counts and date range."""
    dated = with_date_parts(articles)
    return dated.groupBy("published_year", "published_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("published_date").alias("first_date"),
        F.max("published_date").alias("last_date"),
    )


# Reference SQL (DuckDB) of the reports above, over the table db_articles.
_L = "WITH labelled AS (" + LABELLED_ARTICLES_SQL + ")\n"
_LABEL_COUNTS = (
    "count(*) FILTER (WHERE sentiment = 'positive') AS positive, "
    "count(*) FILTER (WHERE sentiment = 'negative') AS negative, "
    "count(*) FILTER (WHERE sentiment = 'neutral') AS neutral"
)

LEXICON_HIT_COUNTS_SQL = (
    _L + "SELECT id AS article_id, CAST(positive_hits AS INTEGER) AS positive_hits, "
    "CAST(negative_hits AS INTEGER) AS negative_hits FROM labelled"
)
CLASSIFY_SENTIMENT_SQL = _L + "SELECT id AS article_id, sentiment FROM labelled"
AUTHOR_ACTIVITY_SQL = (
    _L + "SELECT author, count(*) AS articles, "
    "count(DISTINCT coalesce(source_id, 'unknown')) AS sources, "
    "min(published_at) AS first_published, max(published_at) AS last_published, "
    f"{_LABEL_COUNTS} FROM labelled WHERE author IS NOT NULL GROUP BY author"
)
TOP_AUTHORS_PER_SOURCE_SQL = (
    "SELECT source_id, CAST(rank AS INTEGER) AS rank, author, articles FROM ("
    "SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY articles DESC, "
    "author COLLATE \"binary\") AS rank FROM ("
    "SELECT coalesce(source_id, 'unknown') AS source_id, author, count(*) AS articles "
    "FROM db_articles WHERE author IS NOT NULL GROUP BY 1, 2)) WHERE rank <= 3"
)
LEXICON_WORD_FREQUENCY_SQL = (
    _L + ", words(word, polarity) AS (VALUES "
    + ", ".join(f"('{w}', 'positive')" for w in POSITIVE_WORDS)
    + ", "
    + ", ".join(f"('{w}', 'negative')" for w in NEGATIVE_WORDS)
    + ") SELECT w.word, w.polarity, count(l.id) AS articles, "
    "count(l.id) FILTER (WHERE l.sentiment = 'positive') AS positive, "
    "count(l.id) FILTER (WHERE l.sentiment = 'negative') AS negative, "
    "count(l.id) FILTER (WHERE l.sentiment = 'neutral') AS neutral "
    "FROM words w LEFT JOIN labelled l ON contains(lower(replace(concat_ws(' ', "
    "coalesce(l.title, ''), coalesce(l.description, ''), coalesce(l.content, '')), 'İ', 'i̇')), w.word) "
    "GROUP BY w.word, w.polarity"
)
SOURCE_LEXICON_DRIFT_SQL = (
    "WITH words(word, polarity) AS (VALUES "
    + ", ".join(f"('{w}', 'positive')" for w in POSITIVE_WORDS)
    + ", "
    + ", ".join(f"('{w}', 'negative')" for w in NEGATIVE_WORDS)
    + "), texts AS (SELECT coalesce(source_id, 'unknown') AS source_id, "
    "year(published_at) AS published_year, month(published_at) AS published_month, "
    "lower(replace(concat_ws(' ', coalesce(title, ''), coalesce(description, ''), "
    "coalesce(content, '')), 'İ', 'i̇')) AS t FROM db_articles), "
    "counts AS (SELECT x.source_id, x.published_year, x.published_month, w.word, w.polarity, "
    "count(*) FILTER (WHERE contains(x.t, w.word)) AS articles_with_word, count(*) AS articles "
    "FROM texts x JOIN words w ON true "
    "GROUP BY x.source_id, x.published_year, x.published_month, w.word, w.polarity) "
    "SELECT *, articles_with_word / articles AS share, "
    "CASE WHEN published_year IS NOT NULL THEN articles_with_word / articles - "
    "lag(articles_with_word / articles) OVER (PARTITION BY source_id, word "
    "ORDER BY published_year NULLS LAST, published_month NULLS LAST) END AS share_change "
    "FROM counts"
)
NEUTRAL_LABEL_BREAKDOWN_SQL = (
    _L + "SELECT coalesce(source_id, 'unknown') AS source_id, count(*) AS articles, "
    "count(*) FILTER (WHERE positive_hits = negative_hits) AS neutral, "
    "count(*) FILTER (WHERE positive_hits = 0 AND negative_hits = 0) AS no_lexicon_word, "
    "count(*) FILTER (WHERE positive_hits = negative_hits AND positive_hits > 0) AS tied, "
    "count(*) FILTER (WHERE positive_hits = 0 AND negative_hits = 0) / count(*) AS no_lexicon_share "
    "FROM labelled GROUP BY 1"
)
# The same rule over the title alone: the description and content are blanked
# and the title's NULL taken as empty, so the joined text is the title and two spaces.
HEADLINE_LABEL_AGREEMENT_SQL = (
    _L + ", headlines AS (" + labelled_sql(
        "(SELECT id, title, NULL AS description, NULL AS content FROM db_articles)"
    ) + ") SELECT coalesce(l.source_id, 'unknown') AS source_id, count(*) AS articles, "
    "count(*) FILTER (WHERE h.sentiment = l.sentiment) AS same_label, "
    "count(*) FILTER (WHERE (h.sentiment = 'positive' AND l.sentiment = 'negative') "
    "OR (h.sentiment = 'negative' AND l.sentiment = 'positive')) AS opposite_label, "
    "count(*) FILTER (WHERE h.sentiment = 'neutral' AND l.sentiment <> 'neutral') "
    "AS headline_neutral_only, "
    "count(*) FILTER (WHERE h.sentiment = l.sentiment) / count(*) AS agreement "
    "FROM labelled l JOIN headlines h ON h.id = l.id GROUP BY 1"
)
AUTHOR_TONE_VS_OUTLET_SQL = (
    _L + ", per_author AS (SELECT coalesce(source_id, 'unknown') AS source_id, author, "
    "count(*) AS articles, count(*) FILTER (WHERE sentiment = 'positive') AS positive, "
    "count(*) FILTER (WHERE sentiment = 'negative') AS negative FROM labelled GROUP BY 1, 2), "
    "totals AS (SELECT *, sum(articles) OVER (PARTITION BY source_id) AS source_articles, "
    "sum(positive) OVER (PARTITION BY source_id) AS source_positive FROM per_author) "
    "SELECT source_id, author, articles, positive::DOUBLE / articles AS positive_share, "
    "negative::DOUBLE / articles AS negative_share, CAST(source_articles AS BIGINT) AS source_articles, "
    "source_positive::DOUBLE / source_articles AS source_positive_share, "
    "positive::DOUBLE / articles - source_positive::DOUBLE / source_articles AS positive_share_gap "
    "FROM totals WHERE author IS NOT NULL AND articles >= 5"
)
PUBLISH_TO_LOAD_LAG_SQL = (
    "WITH lags AS (SELECT coalesce(source_id, 'unknown') AS source_id, "
    "(epoch_us(created_at) - epoch_us(published_at)) / 3600000000.0 AS lag_hours "
    "FROM db_articles WHERE published_at IS NOT NULL), "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY source_id ORDER BY lag_hours) AS rn, "
    "count(*) OVER (PARTITION BY source_id) AS n FROM lags) "
    "SELECT source_id, count(*) AS articles, min(lag_hours) AS min_lag_hours, "
    "min(lag_hours) FILTER (WHERE rn = CAST(ceil(n / 2) AS BIGINT)) AS median_lag_hours, "
    "max(lag_hours) AS max_lag_hours, count(*) FILTER (WHERE lag_hours > 48) AS late_articles "
    "FROM ranked GROUP BY source_id"
)
TITLE_LENGTH_BY_SENTIMENT_SQL = (
    _L + "SELECT sentiment, count(*) AS articles, "
    "avg(coalesce(length(title), 0)) AS avg_title_chars, "
    "avg(coalesce(length(content), 0)) AS avg_content_chars, "
    "CAST(max(coalesce(length(content), 0)) AS BIGINT) AS max_content_chars, "
    "count(*) FILTER (WHERE title IS NULL) AS null_titles FROM labelled GROUP BY sentiment"
)
FACT_PARTITION_INVENTORY_SQL = (
    "SELECT CAST(year(published_at) AS INTEGER) AS published_year, "
    "CAST(month(published_at) AS INTEGER) AS published_month, count(*) AS rows, "
    "min(CAST(published_at AS DATE)) AS first_date, max(CAST(published_at AS DATE)) AS last_date "
    "FROM db_articles GROUP BY 1, 2"
)


def author_name_variants(articles: DataFrame) -> DataFrame:
    """Bylines that differ only in case, a leading 'By ' or spacing.

    Key: the byline without a leading 'By ', whitespace runs collapsed to one
    space, fully lowercased.  One row per key with two or more distinct stored
    spellings: name_key, variants (ascending), articles.
    """
    from article_mart.functions.text import whitespace_class

    ws = whitespace_class()
    key = F.lower(
        F.regexp_replace(F.regexp_replace(F.col("author"), f"^(?i:by){ws}+", ""), f"{ws}+", " ")
    )
    return (
        articles.where(F.col("author").isNotNull())
        .groupBy(key.alias("name_key"))
        .agg(F.sort_array(F.collect_set("author")).alias("variants"), F.count(F.lit(1)).alias("articles"))
        .where(F.size("variants") >= 2)
    )


def _author_variants_sql() -> str:
    from article_mart.functions.text import whitespace_class

    ws = whitespace_class()
    key = (
        f"lower(replace(regexp_replace(regexp_replace(author, '^(?i:by){ws}+', ''), '{ws}+', ' ', 'g'), "
        "'İ', 'i̇'))"
    )
    return (
        f"SELECT {key} AS name_key, list_sort(list(DISTINCT author)) AS variants, count(*) AS articles "
        "FROM db_articles WHERE author IS NOT NULL GROUP BY 1 HAVING count(DISTINCT author) >= 2"
    )


AUTHOR_NAME_VARIANTS_SQL = _author_variants_sql()
