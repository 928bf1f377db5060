"""Lexicon sentiment as built-in Column expressions (no Python UDF).

An article's text is its title, description and content joined by single
spaces, NULL parts taken as empty (three NULLs give two spaces).  The text is
lowercased with full Unicode rules, then each lexicon word counts once if it
occurs anywhere as a substring: no word boundaries, stemming, weights or
negation, so 'showing' contains 'win'.  More positive than negative words gives
'positive', the reverse 'negative', anything else 'neutral'.

``contains`` and ``lower`` stay inside whole-stage code generation, so labelling
costs one pass over the text with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The lexicon: ten positive and ten negative words.
POSITIVE_WORDS = (
    "good",
    "great",
    "excellent",
    "positive",
    "success",
    "win",
    "growth",
    "improve",
    "benefit",
    "strong",
)
NEGATIVE_WORDS = (
    "bad",
    "poor",
    "negative",
    "fail",
    "loss",
    "decline",
    "risk",
    "crisis",
    "weak",
    "problem",
)
LABELS = ("positive", "negative", "neutral")

# The article text as a SQL expression over the title, description and content.
ARTICLE_TEXT_SQL = (
    "concat_ws(' ', coalesce(title, ''), coalesce(description, ''), coalesce(content, ''))"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def article_text(title="title", description="description", content="content") -> Column:
    """Title, description and content joined by single spaces, NULL as empty."""
    return F.concat_ws(
        " ",
        F.coalesce(_col(title), F.lit("")),
        F.coalesce(_col(description), F.lit("")),
        F.coalesce(_col(content), F.lit("")),
    )


def hits_sql(lowered: str, words) -> str:
    """SQL counting how many ``words`` occur in the lowercased column ``lowered``."""
    return " + ".join(f"coalesce(CAST(contains({lowered}, '{w}') AS INT), 0)" for w in words)


def label_sql(p: str, n: str) -> str:
    """SQL choosing the label from two hit-count expressions."""
    return (
        f"CASE WHEN {p} > {n} THEN 'positive' WHEN {n} > {p} THEN 'negative' "
        "ELSE 'neutral' END"
    )


def lexicon_hits(lowered, words) -> Column:
    """How many of ``words`` occur as substrings of the lowercased column ``lowered``."""
    return F.expr(hits_sql(lowered, words))


def label(positive_hits, negative_hits) -> Column:
    """'positive', 'negative' or 'neutral' from the two hit-count columns."""
    return F.expr(label_sql(positive_hits, negative_hits))


def sentiment_of(text: str) -> Column:
    """Label of one text column (by name); NULL text is neutral."""
    lowered = f"lower({text})"
    return F.expr(label_sql(f"({hits_sql(lowered, POSITIVE_WORDS)})", f"({hits_sql(lowered, NEGATIVE_WORDS)})"))


def with_lexicon_hits(df: DataFrame, text_sql: str = ARTICLE_TEXT_SQL, prefix: str = "") -> DataFrame:
    """Add ``positive_hits`` and ``negative_hits`` (0..10 each).

    The text is lowercased once in its own projection; the twenty ``contains``
    tests then read that column.  Expressions are given as SQL text, so the plan
    is built with a handful of calls rather than one per word.
    """
    lowered = f"{prefix}_lowered_text"
    return (
        df.withColumn(lowered, F.expr(f"lower({text_sql})"))
        .withColumns(
            {
                f"{prefix}positive_hits": F.expr(hits_sql(lowered, POSITIVE_WORDS)),
                f"{prefix}negative_hits": F.expr(hits_sql(lowered, NEGATIVE_WORDS)),
            }
        )
        .drop(lowered)
    )


def with_sentiment(df: DataFrame, text_sql: str = ARTICLE_TEXT_SQL, name: str = "sentiment") -> DataFrame:
    """Add the lexicon label of each row's article text as column ``name``.

    Lowered text, then the two hit counts, then the label, each in its own
    projection: every ``contains`` runs once per row, and Spark keeps the
    projections apart rather than repeating the counts inside the label.
    """
    hits = with_lexicon_hits(df, text_sql, prefix="_s_")
    return hits.withColumn(name, label("_s_positive_hits", "_s_negative_hits")).drop(
        "_s_positive_hits", "_s_negative_hits"
    )


def word_mask_sql(lowered: str) -> str:
    """SQL of a 20-bit mask: bit i is set when lexicon word i occurs."""
    words = POSITIVE_WORDS + NEGATIVE_WORDS
    return " + ".join(
        f"CAST(coalesce(contains({lowered}, '{w}'), false) AS INT) * {1 << i}"
        for i, w in enumerate(words)
    )


def mask_label(mask: str = "word_mask") -> Column:
    """The lexicon label from a word mask of ``word_mask_sql``.

    Bits 0-9 stand for the positive words and bits 10-19 for the negative
    ones, so the two hit counts are the numbers of set bits in each half.
    """
    n_pos = len(POSITIVE_WORDS)
    low = (1 << n_pos) - 1
    return F.expr(label_sql(f"bit_count({mask} & {low})", f"bit_count({mask} >> {n_pos})"))


def with_word_mask(df: DataFrame, text_sql: str = ARTICLE_TEXT_SQL, name: str = "word_mask") -> DataFrame:
    """Add a bit mask of which of the twenty lexicon words occur in the text."""
    lowered = "_m_lowered_text"
    return (
        df.withColumn(lowered, F.expr(f"lower({text_sql})"))
        .withColumn(name, F.expr(word_mask_sql(lowered)))
        .drop(lowered)
    )


def _sql_hits(words) -> str:
    return " + ".join(f"CAST(contains(_t, '{w}') AS INTEGER)" for w in words)


def labelled_sql(source: str) -> str:
    """Reference SQL (DuckDB) of the labelling rule, as a CTE body over ``source``.

    DuckDB lowercases U+0130 to a plain 'i' while full Unicode lowercasing gives
    'i' plus U+0307, so the SQL spells that mapping out first.
    """
    return f"""
SELECT * EXCLUDE (_t, _p, _n),
       CASE WHEN _p > _n THEN 'positive' WHEN _n > _p THEN 'negative' ELSE 'neutral' END
         AS sentiment,
       _p AS positive_hits, _n AS negative_hits
FROM (
  SELECT *, {_sql_hits(POSITIVE_WORDS)} AS _p, {_sql_hits(NEGATIVE_WORDS)} AS _n
  FROM (
    SELECT *, lower(replace(concat_ws(' ', coalesce(title, ''), coalesce(description, ''),
                                      coalesce(content, '')),
                            'İ', 'i̇')) AS _t
    FROM {source}
  )
)
"""


# Reference SQL (DuckDB) of the labelling rule over the table db_articles.
LABELLED_ARTICLES_SQL = labelled_sql("db_articles")
