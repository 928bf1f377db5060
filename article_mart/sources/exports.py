"""Conforming export lines of any header to the loader's columns, then cleaning them.

An export's header decides where each loader column comes from:

* ``source_id`` comes only from a ``source_id`` column;
* ``source_name`` comes from a ``source_name`` column when the header has one,
  even where its value is NULL, otherwise from ``source`` (opaque text, never
  parsed);
* ``urlToImage`` becomes ``url_to_image`` and ``publishedAt`` the raw time text;
* missing columns become NULL and unknown columns, an ``id`` included, are dropped.

The choice is made from ``df.columns`` while the plan is built, so conforming is
one projection with no per-row branching.  Header names are matched exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from article_mart.functions.text import clean_text
from article_mart.functions.timestamps import parse_published_at
from article_mart.schemas import CONFORMED_COLUMNS

KEY_COLUMNS = ("export_file", "line_no")
_RENAMES = {"url_to_image": "urlToImage", "raw_published_at": "publishedAt"}


def source_column(columns) -> str | None:
    """Header column that supplies the outlet name."""
    if "source_name" in columns:
        return "source_name"
    if "source" in columns:
        return "source"
    return None


def header_names(columns) -> dict[str, str | None]:
    """For each conformed column the header column that supplies it, if there is one."""
    names = {target: _RENAMES.get(target, target) for target in CONFORMED_COLUMNS}
    names["source_name"] = source_column(columns)
    return {target: name if name in columns else None for target, name in names.items()}


def conform(df: DataFrame, keep=KEY_COLUMNS) -> DataFrame:
    """Map one header shape onto the conformed columns, values untouched."""
    columns = list(df.columns)
    picked = [
        (F.col(name) if name else F.lit(None)).cast("string").alias(target) for target, name in header_names(columns).items()
    ]
    return df.select(*[F.col(k) for k in keep if k in columns], *picked)


def conform_all(*frames: DataFrame, keep=KEY_COLUMNS) -> DataFrame:
    """Conform every frame and stack them by name (repeats kept)."""
    conformed = [conform(f, keep) for f in frames]
    out = conformed[0]
    for other in conformed[1:]:
        out = out.unionByName(other)
    return out


def clean_conformed(df: DataFrame) -> DataFrame:
    """Clean every conformed text column and parse the publication time."""
    cleaned = [
        clean_text(c).alias(c) if c in CONFORMED_COLUMNS else F.col(c) for c in df.columns
    ]
    out = df.select(*cleaned)
    return out.withColumn("published_at", parse_published_at("raw_published_at"))


ARTICLE_ORDER = (
    "source_id",
    "source_name",
    "author",
    "title",
    "description",
    "url",
    "url_to_image",
    "published_at",
    "content",
    "raw_published_at",
)


def prepared_rows(*frames: DataFrame, keep=KEY_COLUMNS) -> DataFrame:
    """Conform, clean and parse export lines: the article values ready to load."""
    cleaned = clean_conformed(conform_all(*frames, keep=keep))
    return cleaned.select(*[k for k in keep if k in cleaned.columns], *ARTICLE_ORDER)


def _conformed_and_prepared_sql():
    from article_mart.functions.text import duckdb_clean_sql
    from article_mart.functions.timestamps import duckdb_published_at_sql

    conformed = (
        "SELECT export_file, line_no, source_id, source_name, author, title, description, url, "
        "urlToImage AS url_to_image, publishedAt AS raw_published_at, content FROM feed_rows "
        "UNION ALL SELECT export_file, line_no, NULL, source, author, title, description, url, "
        "NULL, publishedAt, content FROM legacy_feed_rows"
    )
    cleaned = (
        "SELECT export_file, line_no, "
        + ", ".join(f"{duckdb_clean_sql(c)} AS {c}" for c in CONFORMED_COLUMNS)
        + " FROM conformed"
    )
    prepared = (
        "SELECT export_file, line_no, source_id, source_name, author, title, description, url, "
        f"url_to_image, {duckdb_published_at_sql('raw_published_at')} AS published_at, content, "
        "raw_published_at FROM cleaned"
    )
    return conformed, cleaned, prepared


# Reference SQL (DuckDB) over feed_rows and legacy_feed_rows: the conformed
# lines, and a WITH prefix defining conformed, cleaned and prepared lines.
CONFORMED_SQL, _CLEANED, _PREPARED = _conformed_and_prepared_sql()
CONFORM_EXPORT_COLUMNS_SQL = CONFORMED_SQL
PREPARED_LINES_WITH = (
    f"WITH conformed AS ({CONFORMED_SQL}), cleaned AS ({_CLEANED}), prepared AS ({_PREPARED})\n"
)
PARSE_PUBLISHED_AT_SQL = (
    PREPARED_LINES_WITH + "SELECT export_file, line_no, raw_published_at, published_at FROM prepared"
)
