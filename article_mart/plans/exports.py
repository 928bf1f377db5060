"""Profiles and quality reports over landed export lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from article_mart.functions.text import clean_text, clean_text_sql, is_blank, is_na_token, is_padded
from article_mart.functions.widths import WIDTH_LIMITS, any_over_limit
from article_mart.operators.duplicates import row_digest
from article_mart.operators.sketches import delivery_date
from article_mart.schemas import FEED_COLUMNS
from article_mart.sources.exports import source_column

FEED_TABLES = ("feed_rows", "legacy_feed_rows")


def _text_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in ("export_file", "line_no")]


def melt(df: DataFrame, columns, keep=()) -> DataFrame:
    """One row per (input row, column): ``column_name`` and ``value``."""
    entries = ", ".join(f"'{c}', `{c}`" for c in columns)
    return df.select(*keep, F.expr(f"stack({len(columns)}, {entries}) AS (column_name, value)"))


def value_digest(c: str):
    """SHA-256 of a text value, which distinct counts shuffle instead of long texts."""
    return F.unhex(F.sha2(c, 256))


def column_null_profile(feed: DataFrame, columns=FEED_COLUMNS) -> DataFrame:
    """Per text column: NULL, NA token, blank and padded values, distinct values."""
    cells = melt(feed, columns).withColumn("digest", value_digest("value"))
    v = F.col("value")
    return cells.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(v.isNull()).alias("nulls"),
        F.count_if(is_na_token(v)).alias("na_tokens"),
        F.count_if(is_blank(v)).alias("blank"),
        F.count_if(is_padded(v)).alias("padded"),
        F.countDistinct("digest").alias("distinct_values"),
    )


def na_token_census(tables: dict) -> DataFrame:
    """Occurrences of each NA token per table and column (no trimming)."""
    frames = []
    for name, df in tables.items():
        cells = melt(df, _text_columns(df)).where(is_na_token("value"))
        frames.append(cells.select(F.lit(name).alias("table_name"), "column_name", F.col("value").alias("token")))
    census = reduce(DataFrame.unionByName, frames)
    return census.groupBy("table_name", "column_name", "token").agg(F.count(F.lit(1)).alias("occurrences"))


def unparsed_timestamps(parsed: DataFrame) -> DataFrame:
    """Cleaned publication texts that did not parse, with counts and file spread."""
    return (
        parsed.where(F.col("raw_published_at").isNotNull() & F.col("published_at").isNull())
        .groupBy("raw_published_at")
        .agg(F.count(F.lit(1)).alias("occurrences"), F.countDistinct("export_file").alias("files"))
    )


def export_file_profile(tables: dict) -> DataFrame:
    """Per (table, export file): rows, lines, exact repeats and cleaned outlet names.

    Repeats are found by a digest of the whole row, so no text is shuffled.
    """
    frames = []
    for name, df in tables.items():
        cols = df.columns
        name_col = source_column([c for c in cols if c in ("source", "source_name")])
        repeats = (
            df.select("export_file", row_digest(cols).alias("_digest"))
            .groupBy("export_file", "_digest")
            .agg(F.count(F.lit(1)).alias("_copies"))
            .groupBy("export_file")
            .agg(F.sum(F.col("_copies") - 1).alias("exact_repeats"))
        )
        base = df.groupBy("export_file").agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("line_no").alias("distinct_lines"),
            F.max("line_no").alias("max_line_no"),
            F.countDistinct(clean_text(name_col) if name_col else F.lit(None)).alias("sources"),
        )
        frames.append(
            base.join(repeats, "export_file", "left").select(
                F.lit(name).alias("table_name"),
                "export_file",
                "rows",
                "distinct_lines",
                "max_line_no",
                F.coalesce(F.col("exact_repeats"), F.lit(0)).cast("long").alias("exact_repeats"),
                "sources",
            )
        )
    return reduce(DataFrame.unionByName, frames)


def cleaned_names(tables: dict) -> DataFrame:
    """Cleaned outlet names of every landed row (source_name, or the legacy source)."""
    frames = []
    for df in tables.values():
        col = source_column(df.columns)
        frames.append(df.select(clean_text(col).alias("name")))
    return reduce(DataFrame.unionByName, frames).where(F.col("name").isNotNull())


def outlet_name_variants(tables: dict) -> DataFrame:
    """Names equal after full Unicode lowercasing but spelled differently."""
    names = cleaned_names(tables)
    return (
        names.groupBy(F.lower("name").alias("name_key"))
        .agg(F.sort_array(F.collect_set("name")).alias("variants"), F.count(F.lit(1)).alias("rows"))
        .where(F.size("variants") >= 2)
    )


def cleaned_widths(conformed: DataFrame) -> DataFrame:
    """Conformed lines with every text column cleaned (times not parsed)."""
    return conformed.select(
        "export_file",
        "line_no",
        *[F.expr(clean_text_sql(f"`{c}`")).alias(c) for c in WIDTH_LIMITS],
    )


def oversize_fields(cleaned: DataFrame) -> DataFrame:
    """One row per landed row and column over its width limit."""
    entries = ", ".join(
        f"'{c}', CAST({'char_length' if unit == 'chars' else 'octet_length'}(`{c}`) AS BIGINT), "
        f"CAST({limit} AS BIGINT)"
        for c, (limit, unit) in WIDTH_LIMITS.items()
    )
    cells = cleaned.select(
        "export_file",
        "line_no",
        F.expr(f"stack({len(WIDTH_LIMITS)}, {entries}) AS (column_name, length, limit)"),
    )
    return cells.where(F.col("length") > F.col("limit"))


def validate_files(cleaned: DataFrame) -> DataFrame:
    """Per export file: rows, rows over a width limit, first bad line, verdict."""
    bad = any_over_limit()
    return (
        cleaned.groupBy("export_file")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(bad).alias("oversize_rows"),
            F.min(F.when(bad, F.col("line_no"))).alias("first_bad_line"),
        )
        .withColumn("verdict", F.when(F.col("oversize_rows") == 0, "pass").otherwise("fail"))
    )


def late_articles(parsed: DataFrame, late_days: int = 2) -> DataFrame:
    """Per export file: lines published more than ``late_days`` before delivery."""
    ts = F.col("published_at")
    cutoff = F.date_sub(delivery_date(), late_days).cast("timestamp_ntz")
    per_file = parsed.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(ts.isNull()).alias("undated_rows"),
        F.count_if(ts < cutoff).alias("late_rows"),
        F.min(ts).alias("_earliest"),
    )
    delivered = delivery_date()
    return per_file.select(
        "export_file",
        delivered.alias("delivery_date"),
        "rows",
        "undated_rows",
        "late_rows",
        F.datediff(delivered, F.to_date("_earliest")).cast("long").alias("max_lateness_days"),
    )


def _profile_sql():
    from article_mart.functions.text import NA_TOKENS, WHITESPACE, duckdb_clean_sql
    from article_mart.functions.widths import WIDTH_LIMITS
    from article_mart.sources.exports import PREPARED_LINES_WITH

    tokens = ", ".join("'" + t + "'" for t in NA_TOKENS)
    ws = "'" + WHITESPACE + "'"
    cells = " UNION ALL ".join(f"SELECT '{c}' AS column_name, \"{c}\" AS value FROM feed_rows" for c in FEED_COLUMNS)
    null_profile = (
        f"SELECT column_name, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS nulls, "
        f"count(*) FILTER (WHERE value IN ({tokens})) AS na_tokens, "
        f"count(*) FILTER (WHERE length(value) > 0 AND length(trim(value, {ws})) = 0) AS blank, "
        f"count(*) FILTER (WHERE value IS NOT NULL AND value NOT IN ({tokens}) AND "
        f"NOT (length(value) > 0 AND length(trim(value, {ws})) = 0) AND trim(value, {ws}) <> value) AS padded, "
        f"count(DISTINCT value) AS distinct_values FROM ({cells}) GROUP BY column_name"
    )
    legacy_cols = ("source", "author", "title", "description", "url", "publishedAt", "content")
    census_cells = " UNION ALL ".join(
        [f"SELECT 'feed_rows' AS table_name, '{c}' AS column_name, \"{c}\" AS value FROM feed_rows" for c in FEED_COLUMNS]
        + [f"SELECT 'legacy_feed_rows', '{c}', \"{c}\" FROM legacy_feed_rows" for c in legacy_cols]
    )
    census = (
        f"SELECT table_name, column_name, value AS token, count(*) AS occurrences FROM ({census_cells}) "
        f"WHERE value IN ({tokens}) GROUP BY 1, 2, 3"
    )
    unparsed = (
        PREPARED_LINES_WITH + "SELECT raw_published_at, count(*) AS occurrences, "
        "count(DISTINCT export_file) AS files FROM prepared WHERE raw_published_at IS NOT NULL "
        "AND published_at IS NULL GROUP BY 1"
    )

    def file_profile(table, name_col):
        return (
            f"SELECT '{table}' AS table_name, export_file, count(*) AS rows, "
            "count(DISTINCT line_no) AS distinct_lines, max(line_no) AS max_line_no, "
            f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table} t2 WHERE t2.export_file "
            f"= t.export_file)) AS exact_repeats, count(DISTINCT {duckdb_clean_sql(name_col)}) AS sources "
            f"FROM {table} t GROUP BY export_file"
        )

    file_profiles = file_profile("feed_rows", "source_name") + " UNION ALL " + file_profile(
        "legacy_feed_rows", "source"
    )
    names = (
        f"SELECT {duckdb_clean_sql('source_name')} AS name FROM feed_rows UNION ALL "
        f"SELECT {duckdb_clean_sql('source')} FROM legacy_feed_rows"
    )
    variants = (
        "SELECT lower(replace(name, 'İ', 'i̇')) AS name_key, list_sort(list(DISTINCT name)) AS variants, "
        f"count(*) AS rows FROM ({names}) WHERE name IS NOT NULL GROUP BY 1 "
        "HAVING count(DISTINCT name) >= 2"
    )
    def duck_len(c, unit):
        return f"length({c})" if unit == "chars" else f"octet_length(encode({c}))"

    measured = ", ".join(
        f"('{c}', CAST({duck_len(c, unit)} AS BIGINT), CAST({limit} AS BIGINT))"
        for c, (limit, unit) in WIDTH_LIMITS.items()
    )
    oversize = (
        PREPARED_LINES_WITH + "SELECT export_file, line_no, m.column_name, m.length, m.\"limit\" FROM cleaned, "
        f"LATERAL (SELECT * FROM (VALUES {measured}) v(column_name, length, \"limit\")) m "
        "WHERE m.length > m.\"limit\""
    )
    bad = " OR ".join(
        f"coalesce({duck_len(c, unit)} > {limit}, false)" for c, (limit, unit) in WIDTH_LIMITS.items()
    )
    validate = (
        PREPARED_LINES_WITH + f"SELECT export_file, count(*) AS rows, count(*) FILTER (WHERE {bad}) "
        f"AS oversize_rows, min(line_no) FILTER (WHERE {bad}) AS first_bad_line, "
        f"CASE WHEN count(*) FILTER (WHERE {bad}) = 0 THEN 'pass' ELSE 'fail' END AS verdict "
        "FROM cleaned GROUP BY export_file"
    )
    delivered = "CAST(regexp_extract(export_file, 'landing/[^/]+/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE)"
    late = (
        PREPARED_LINES_WITH + f"SELECT export_file, {delivered} AS delivery_date, count(*) AS rows, "
        "count(*) FILTER (WHERE published_at IS NULL) AS undated_rows, "
        f"count(*) FILTER (WHERE published_at < CAST({delivered} - INTERVAL 2 DAY AS TIMESTAMP)) AS late_rows, "
        f"CAST({delivered} - CAST(min(published_at) AS DATE) AS BIGINT) AS max_lateness_days "
        "FROM prepared GROUP BY export_file"
    )
    clean_fields = "SELECT export_file, line_no, " + ", ".join(
        f"{duckdb_clean_sql(chr(34) + c + chr(34))} AS \"{c}\"" for c in FEED_COLUMNS
    ) + " FROM feed_rows"
    return {
        "column_null_profile": null_profile,
        "na_token_census": census,
        "unparsed_timestamp_report": unparsed,
        "export_file_profile": file_profiles,
        "outlet_name_variants": variants,
        "oversize_field_report": oversize,
        "validate_export_files": validate,
        "late_article_report": late,
        "clean_text_fields": clean_fields,
    }


# Reference SQL (DuckDB) of the reports above, over feed_rows and legacy_feed_rows.
_PROFILE_SQL = _profile_sql()
COLUMN_NULL_PROFILE_SQL = _PROFILE_SQL["column_null_profile"]
NA_TOKEN_CENSUS_SQL = _PROFILE_SQL["na_token_census"]
UNPARSED_TIMESTAMP_REPORT_SQL = _PROFILE_SQL["unparsed_timestamp_report"]
EXPORT_FILE_PROFILE_SQL = _PROFILE_SQL["export_file_profile"]
OUTLET_NAME_VARIANTS_SQL = _PROFILE_SQL["outlet_name_variants"]
OVERSIZE_FIELD_REPORT_SQL = _PROFILE_SQL["oversize_field_report"]
VALIDATE_EXPORT_FILES_SQL = _PROFILE_SQL["validate_export_files"]
LATE_ARTICLE_REPORT_SQL = _PROFILE_SQL["late_article_report"]
CLEAN_TEXT_FIELDS_SQL = _PROFILE_SQL["clean_text_fields"]
