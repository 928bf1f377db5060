"""Loading export lines into the article table.

Export lines are conformed to the loader columns (``sources.exports``) and
given ordered surrogate ids: rows ordered by export file (binary order) and
line number get ``M+1, M+2, ...`` after the table's current largest id ``M``,
without gaps.  An id is the number of lines in earlier files plus the line's position
in its own, so only file names and line numbers are shuffled and sorted.

A loader run takes a prefix of its file under a row limit: NULL keeps every
line, ``n >= 0`` the first ``n`` lines, ``n < 0`` all but the last ``-n``.
Replaying the run log applies each committed run in start order, ids
continuing across runs.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from article_mart.functions.widths import WIDTH_LIMITS, reject_over_limit
from article_mart.operators.ordering import with_group_positions, with_positions, with_running_total
from article_mart.schemas import ARTICLE_COLUMNS, ARTICLES
from article_mart.sources.article_table import LOAD, append_load, published_loads, read_loads, table_end
from article_mart.sources.csv_files import read_export_lines
from article_mart.sources.exports import clean_conformed, conform_all, prepared_rows
from article_mart.session import stored

log = logging.getLogger(__name__)

COMMITTED = "committed"
RUNNING = "running"


@dataclass
class LoadReport:
    rows_read: int
    rows_inserted: int
    first_id: int | None
    last_id: int | None


def kept_lines(lines: Column, row_limit: Column) -> Column:
    """How many lines a run keeps of a file with ``lines`` lines."""
    return (
        F.when(row_limit.isNull(), lines)
        .when(row_limit >= 0, F.least(row_limit, lines))
        .otherwise(F.greatest(lines + row_limit, F.lit(0)))
    ).cast("long")


def finished(lines: DataFrame) -> DataFrame:
    """Clean and parse conformed lines; lines already prepared pass unchanged.

    Positions and ids are assigned on the conformed lines, before this step,
    so the range partitioner's sampling pass never runs the text cleaning and
    time parsing: they run once, after the lines are placed.
    """
    return lines if "published_at" in lines.columns else clean_conformed(lines)


def file_sizes(lines: DataFrame) -> DataFrame:
    """For each export file its ``lines`` and those of all files ``before`` it, in binary order of their names.

    ``numbered`` is true if the line numbers run from 1 without gaps or repeats, so that
    they are the positions in the file.  Only file names and line numbers are shuffled.
    """
    numbers = lines.groupBy("export_file", "line_no").agg(F.count(F.lit(1)).alias("n"))
    numbered = (F.max("n") == 1) & (F.min("line_no") == 1) & (F.max("line_no") == F.count(F.lit(1)))
    files = numbers.groupBy("export_file").agg(F.sum("n").alias("lines"), numbered.alias("numbered"))
    return stored(with_running_total(files, ["export_file"], "lines", "before"), "export-files")


def placed_lines(lines: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Add each line's ``position`` in its file and the number of lines in the files ``before``.

    Positions are the line numbers, so no text is shuffled or sorted, except in files that
    repeat or leave out numbers.  There is one row for each file to join, which Spark
    broadcasts if they are small enough.
    """
    files = file_sizes(lines) if files is None else files
    known = files.where("numbered").select("export_file", "before")
    placed = lines.join(known, "export_file").withColumn("position", F.col("line_no"))
    odd = files.where("NOT numbered").select("export_file", "before")
    if odd.isEmpty():
        return placed
    sorted_lines = with_group_positions(lines.join(odd, "export_file"), "export_file", ["line_no"], "position")
    return placed.unionByName(sorted_lines)


def assign_ids(lines: DataFrame, start_after: int = 0) -> DataFrame:
    """Ids ``start_after + 1 ...`` in (export_file, line_no) order, without gaps."""
    id = (F.col("before") + F.col("position") + F.lit(start_after)).cast("long")
    return finished(placed_lines(lines).withColumn("id", id).drop("before", "position"))


def largest_id(spark, table: str) -> int:
    """Largest id in the catalogued article table; 0 for an empty table."""
    return int(read_loads(spark, table).agg(F.max("id")).first()[0] or 0)


def article_rows(with_ids: DataFrame, created_at) -> DataFrame:
    """The 12 article columns, ``created_at`` set from a literal or a column."""
    stamp = created_at if isinstance(created_at, Column) else F.lit(created_at).cast("timestamp")
    return with_ids.withColumn("created_at", stamp).select(*ARTICLE_COLUMNS)


def ingest(
    frames,
    table: str,
    load_time: datetime,
    row_limit: int | None = None,
    check_widths: bool = False,
) -> LoadReport:
    """Append the export lines of ``frames`` to the catalogued article table ``table``.

    Ids continue after the table's largest id, in (export_file, line_no)
    order.  ``row_limit`` keeps the head of the load in that order: NULL keeps
    every line, ``n >= 0`` the first ``n``, ``n < 0`` all but the last ``-n``.
    With ``check_widths`` a value over its column width fails the load instead
    of being stored.  The load is published all or nothing, and several loaders may
    work on a table at the same time (``sources.article_table.append_load``).
    """
    return ingest_lines(conform_all(*frames), table, load_time, row_limit, check_widths)


def ingest_lines(
    lines: DataFrame,
    table: str,
    load_time: datetime,
    row_limit: int | None = None,
    check_widths: bool = False,
) -> LoadReport:
    """As ``ingest``, for lines that are conformed already."""
    spark = lines.sparkSession
    end = table_end(spark, table)
    start = end[1]
    files = file_sizes(lines)
    rows_read = int(files.agg(F.sum("lines")).first()[0] or 0)
    placed = placed_lines(lines, files).withColumn("id", F.col("before") + F.col("position"))
    if row_limit is not None:
        keep = spark.range(1).select(kept_lines(F.lit(rows_read), F.lit(row_limit).cast("long"))).first()[0]
        placed = placed.where(F.col("id") <= keep)
    with_ids = finished(placed.withColumn("id", (F.col("id") + F.lit(start)).cast("long")).drop("before", "position"))
    if check_widths:
        with_ids = with_ids.select(
            *[reject_over_limit(c).alias(c) if c in WIDTH_LIMITS else F.col(c) for c in with_ids.columns]
        )
    inserted, start = append_load(article_rows(with_ids, load_time), table, end)
    log.info("Rows read: %d, inserted: %d", rows_read, inserted)
    return LoadReport(
        rows_read=rows_read,
        rows_inserted=inserted,
        first_id=start + 1 if inserted else None,
        last_id=start + inserted if inserted else None,
    )


def line_ids(lines: DataFrame, report: LoadReport) -> DataFrame:
    """Which line of which file each article of a load without a row limit came from: (id, export_file, line_no)."""
    placed = placed_lines(lines.select("export_file", "line_no"))
    id = F.col("before") + F.col("position") + F.lit((report.first_id or 1) - 1)
    return placed.select(id.cast("long").alias("id"), "export_file", "line_no")


def ingest_csv_files(
    spark,
    paths,
    table: str,
    load_time: datetime,
    row_limit: int | None = None,
    check_widths: bool = False,
) -> LoadReport:
    """Load CSV export files of any header shapes (each read with its own header).

    The files are read once; their lines are stored as Parquet where they are read.
    """
    lines = stored(read_export_lines(spark, paths), "export-lines")
    return ingest_lines(lines, table, load_time, row_limit, check_widths)


def run_lines(prepared: DataFrame, runs: DataFrame) -> DataFrame:
    """Each run's landed lines with their 1-based position and the run's keep count.

    ``runs`` is the run log (one row per run), joined to the lines by file; a
    file loaded by two runs gives its lines to both.  Exact repeats are separate,
    adjacent lines.
    """
    per_file = prepared.groupBy("export_file").agg(F.count(F.lit(1)).alias("lines"))
    sized = runs.join(per_file, "export_file").withColumn(
        "kept", kept_lines(F.col("lines"), F.col("row_limit"))
    )
    # One row per run: read back from storage, so that Spark broadcasts
    # them if their size in bytes allows and a file holding a third
    # of all lines is never shuffled to one task by this join.
    positioned = placed_lines(prepared).drop("before")
    return positioned.join(stored(sized, "join-side"), "export_file").where(F.col("position") <= F.col("kept"))


def replay(prepared: DataFrame, load_log: DataFrame) -> DataFrame:
    """The article table rebuilt from the committed runs of the log, ids 1, 2, ...; ``load_run`` names the run.

    Runs are taken in order of ``started_at`` then ``run_id``; each adds its kept
    lines in file order, and ``created_at`` is the run's start.
    """
    runs = load_log.where(F.col("status") == COMMITTED).select(
        "run_id", "export_file", "row_limit", "started_at"
    )
    taken = finished(run_lines(prepared, runs))
    per_run = taken.groupBy("run_id", "started_at").agg(F.count(F.lit(1)).alias("added"))
    offsets = with_running_total(per_run, ["started_at", "run_id"], "added", "offset").select(
        "run_id", "offset"
    )
    with_ids = taken.join(stored(offsets, "join-side"), "run_id").withColumn(
        "id", (F.col("offset") + F.col("position")).cast("long")
    )
    return with_ids.withColumns({"created_at": F.col("started_at"), LOAD: F.col("run_id")}).select(*ARTICLE_COLUMNS, LOAD)


def lines_taken(prepared: DataFrame, load_log: DataFrame) -> DataFrame:
    """Which lines of its file each logged run takes, whatever its status."""
    runs = load_log.select("run_id", "export_file", "row_limit")
    return run_lines(prepared.select("export_file", "line_no"), runs).select(
        "run_id", "export_file", "line_no", "position"
    )


def run_summary(prepared: DataFrame, load_log: DataFrame) -> DataFrame:
    """Per run: landed lines, rows added under its limit, and whether it repeated
    an earlier committed load of the same file."""
    per_file = prepared.groupBy("export_file").agg(F.count(F.lit(1)).alias("lines"))
    runs = load_log.join(per_file, "export_file", "left").withColumn(
        "lines", F.coalesce(F.col("lines"), F.lit(0)).cast("long")
    )
    earlier = (
        Window.partitionBy("export_file")
        .orderBy("started_at", "run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    committed = (F.col("status") == COMMITTED).cast("int")
    return runs.select(
        "run_id",
        "export_file",
        "status",
        "lines",
        F.when(F.col("status") == COMMITTED, kept_lines(F.col("lines"), F.col("row_limit")))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("rows_added"),
        F.coalesce(F.max(committed).over(earlier) == 1, F.lit(False)).alias("repeat_load"),
    )


def pending_files(prepared: DataFrame, load_log: DataFrame) -> DataFrame:
    """Landed files with no committed run."""
    files = prepared.select("export_file").distinct()
    done = load_log.where(F.col("status") == COMMITTED).select("export_file")
    return files.join(done, "export_file", "left_anti")


def new_runs(files: DataFrame, load_log: DataFrame, started_at: datetime, host: str) -> DataFrame:
    """A run for each of ``files``, numbered after the log's last run, without a status."""
    last = load_log.agg(F.max("run_id")).first()[0] or 0
    numbered = with_positions(files.select("export_file"), ["export_file"], "_n")
    return numbered.select(
        (F.lit(last) + F.col("_n")).cast("long").alias("run_id"),
        "export_file",
        F.lit(None).cast("long").alias("row_limit"),
        F.lit(started_at).cast("timestamp").alias("started_at"),
        F.lit(host).alias("loader_host"),
    )


def log_runs(runs: DataFrame, status: str, log_location: str) -> None:
    """Add entries with ``status`` for ``runs`` to the run log, in one file, so that they appear together."""
    columns = runs.sparkSession.read.parquet(log_location).columns
    runs.withColumn("status", F.lit(status)).select(*columns).coalesce(1).write.mode("append").parquet(log_location)


def settle_runs(spark, log_location: str, table: str) -> None:
    """Log the runs of the last load as committed if a stop came between publishing and logging it.

    A load is published under the number of its first run.
    """
    last = max(published_loads(spark, table), default=None)
    if last is None:
        return
    entries = spark.read.parquet(log_location)
    done = entries.where(F.col("status") == COMMITTED).select("run_id")
    left = stored(entries.where(F.col("run_id") >= last).join(done, "run_id", "left_anti"), "open-runs")
    if not left.where(F.col("run_id") == last).isEmpty():
        log_runs(left, COMMITTED, log_location)


def prepare_exports(*frames: DataFrame) -> DataFrame:
    """Conformed, cleaned and parsed lines with their file and line number."""
    return prepared_rows(*frames)


def _ingest_sql():
    from article_mart.sources.exports import PREPARED_LINES_WITH

    cols = (
        "source_id, source_name, author, title, description, url, url_to_image, published_at, "
        "content, raw_published_at"
    )
    ingest_sql = (
        PREPARED_LINES_WITH + "SELECT CAST(row_number() OVER (ORDER BY export_file, line_no) AS BIGINT) "
        f"AS id, {cols}, TIMESTAMPTZ '{{load_time}}+00' AS created_at FROM prepared"
    )
    runs = (
        ", per_file AS (SELECT export_file, count(*) AS lines FROM prepared GROUP BY 1), "
        "runs AS (SELECT l.*, p.lines, CAST(CASE WHEN row_limit IS NULL THEN p.lines "
        "WHEN row_limit >= 0 THEN least(row_limit, p.lines) ELSE greatest(p.lines + row_limit, 0) END "
        "AS BIGINT) AS kept FROM load_log l JOIN per_file p USING (export_file){where}), "
        "taken AS (SELECT * FROM (SELECT r.run_id, r.started_at, r.kept, x.*, row_number() OVER "
        "(PARTITION BY r.run_id ORDER BY x.line_no) AS position FROM runs r JOIN prepared x "
        "USING (export_file)) WHERE position <= kept)\n"
    )
    replay_sql = (
        PREPARED_LINES_WITH
        + runs.format(where=" WHERE status = 'committed'")
        + "SELECT CAST(row_number() OVER (ORDER BY started_at, run_id, position) AS BIGINT) AS id, "
        f"{cols}, started_at AS created_at FROM taken"
    )
    lines_sql = (
        PREPARED_LINES_WITH
        + runs.format(where="")
        + "SELECT run_id, export_file, line_no, position FROM taken"
    )
    summary_sql = (
        PREPARED_LINES_WITH
        + ", per_file AS (SELECT export_file, count(*) AS lines FROM prepared GROUP BY 1) "
        "SELECT run_id, export_file, status, coalesce(lines, 0) AS lines, "
        "CAST(CASE WHEN status <> 'committed' THEN 0 WHEN row_limit IS NULL THEN coalesce(lines, 0) "
        "WHEN row_limit >= 0 THEN least(row_limit, coalesce(lines, 0)) "
        "ELSE greatest(coalesce(lines, 0) + row_limit, 0) END AS BIGINT) AS rows_added, "
        "coalesce(max(CASE WHEN status = 'committed' THEN 1 ELSE 0 END) OVER (PARTITION BY export_file "
        "ORDER BY started_at, run_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 1, false) "
        "AS repeat_load FROM load_log LEFT JOIN per_file USING (export_file)"
    )
    pending_sql = (
        PREPARED_LINES_WITH + f"SELECT export_file, line_no, {cols} FROM prepared WHERE export_file "
        "NOT IN (SELECT export_file FROM load_log WHERE status = 'committed')"
    )
    return ingest_sql, replay_sql, lines_sql, summary_sql, pending_sql


# Reference SQL (DuckDB) of the loads above, over feed_rows, legacy_feed_rows
# and load_log.  The ingest SQL has a ``{load_time}`` placeholder.
(
    INGEST_EXPORT_FILES_SQL_TEMPLATE,
    REPLAY_LOAD_LOG_SQL,
    LINES_TAKEN_PER_RUN_SQL,
    LOAD_RUN_SUMMARY_SQL,
    RESUME_PENDING_LOADS_SQL,
) = _ingest_sql()


def load_gaps(landed: DataFrame, load_log: DataFrame) -> DataFrame:
    """Per export file seen landed or logged: lines, runs and its load state.

    state: 'loaded' (landed, with a committed run), 'never_loaded' (landed,
    no committed run) or 'missing_file' (committed or attempted runs, but no
    landed lines).
    """
    files = landed.groupBy("export_file").agg(F.count(F.lit(1)).alias("lines"))
    runs = load_log.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == COMMITTED).alias("committed_runs"),
    )
    joined = files.join(runs, "export_file", "full_outer")
    state = (
        F.when(F.col("lines").isNull(), "missing_file")
        .when(F.coalesce(F.col("committed_runs"), F.lit(0)) > 0, "loaded")
        .otherwise("never_loaded")
    )
    return joined.select(
        "export_file",
        F.coalesce(F.col("lines"), F.lit(0)).cast("long").alias("lines"),
        F.coalesce(F.col("runs"), F.lit(0)).cast("long").alias("runs"),
        F.coalesce(F.col("committed_runs"), F.lit(0)).cast("long").alias("committed_runs"),
        state.alias("state"),
    )


# Reference SQL (DuckDB) of the load-gap report over the feeds and load_log.
LOAD_GAP_REPORT_SQL = (
    "WITH files AS (SELECT export_file, count(*) AS lines FROM (SELECT export_file FROM feed_rows "
    "UNION ALL SELECT export_file FROM legacy_feed_rows) GROUP BY 1), "
    "runs AS (SELECT export_file, count(*) AS runs, count(*) FILTER (WHERE status = 'committed') "
    "AS committed_runs FROM load_log GROUP BY 1) "
    "SELECT coalesce(f.export_file, r.export_file) AS export_file, coalesce(lines, 0) AS lines, "
    "coalesce(runs, 0) AS runs, coalesce(committed_runs, 0) AS committed_runs, "
    "CASE WHEN lines IS NULL THEN 'missing_file' WHEN coalesce(committed_runs, 0) > 0 THEN 'loaded' "
    "ELSE 'never_loaded' END AS state FROM files f FULL OUTER JOIN runs r USING (export_file)"
)
