"""Ordered ids, row limits, all-or-nothing loads and log replay."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from article_mart.operators import ingest
from article_mart.operators.ordering import lower_median, with_group_positions, with_positions, with_running_total
from article_mart.schemas import FEED_COLUMNS
from article_mart.sources.article_table import create_load_table, publish_load, read_loads

LOAD_TIME = dt.datetime(2025, 1, 20)


def new_table(spark, scratch):
    """An empty article table in the test's folder."""
    name = "articles_" + os.path.basename(scratch).replace("-", "_")
    create_load_table(spark, name, f"{scratch}/articles")
    return name


def feed(spark, files):
    """Export lines made up for the test: {file: number of lines}; titles name the line."""
    rows = []
    for name, n in files.items():
        for line in range(1, n + 1):
            values = {c: None for c in FEED_COLUMNS}
            values["title"] = f"{name}:{line}"
            values["publishedAt"] = " 2024-03-01T10:00:00Z "
            rows.append((name, line, *[values[c] for c in FEED_COLUMNS]))
    schema = "export_file string, line_no bigint, " + ", ".join(f"{c} string" for c in FEED_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_positions_match_a_global_row_number(spark):
    rnd = random.Random(3)
    # Skewed keys: one key holds about a third of the rows; ties on the full key are exact repeats.
    rows = [("hot" if rnd.random() < 0.33 else f"k{rnd.randint(0, 40)}", rnd.randint(0, 30)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = with_positions(df, ["k", "v"], "pos").orderBy("pos").select("k", "v", "pos").collect()
    assert [r.pos for r in got] == list(range(1, len(rows) + 1))
    assert [(r.k, r.v) for r in got] == sorted(rows)


def test_group_positions_and_running_totals(spark):
    rows = [(g, i) for g in ("a", "b", "c") for i in range({"a": 50, "b": 3, "c": 400}[g])]
    df = spark.createDataFrame(rows, "g string, i int")
    got = with_group_positions(df, "g", ["i"], "p").collect()
    assert all(r.p == r.i + 1 for r in got)
    sizes = df.groupBy("g").agg(F.count(F.lit(1)).alias("n"))
    totals = {r.g: r.before for r in with_running_total(sizes, ["g"], "n", "before").collect()}
    assert totals == {"a": 0, "b": 50, "c": 53}


def test_lower_median(spark):
    rows = [("x", float(v)) for v in (5, 1, 3, 2)] + [("y", 7.0)] + [("z", float(v)) for v in (9, 8, 7)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in lower_median(df, "g", "v", "m").collect()}
    assert got == {"x": 2.0, "y": 7.0, "z": 8.0}


@pytest.mark.parametrize("limit,expected", [(None, 5), (0, 0), (2, 2), (9, 5), (-1, 4), (-7, 0)])
def test_row_limits(spark, limit, expected):
    lines = F.lit(5)
    kept = spark.range(1).select(ingest.kept_lines(lines, F.lit(limit).cast("long")).alias("k")).first().k
    assert kept == expected


def test_two_loads_give_ids_one_to_two_n(spark, scratch):
    frame = feed(spark, {"f/b.csv": 3, "f/a.csv": 2})
    table = new_table(spark, scratch)
    first = ingest.ingest([frame], table, LOAD_TIME)
    second = ingest.ingest([frame], table, LOAD_TIME)
    assert (first.rows_inserted, second.rows_inserted) == (5, 5)
    rows = read_loads(spark, table).orderBy("id").collect()
    assert [r.id for r in rows] == list(range(1, 11))
    assert [r.title for r in rows[:5]] == ["f/a.csv:1", "f/a.csv:2", "f/b.csv:1", "f/b.csv:2", "f/b.csv:3"]
    assert rows[0].published_at == dt.datetime(2024, 3, 1, 10)
    assert rows[0].raw_published_at == "2024-03-01T10:00:00Z"


def test_failed_load_adds_nothing(spark, scratch):
    from article_mart.functions.widths import reject_over_limit

    table = new_table(spark, scratch)
    good = ingest.article_rows(ingest.assign_ids(ingest.prepare_exports(feed(spark, {"a": 2})), 0), LOAD_TIME)
    publish_load(good, table)
    bad = ingest.article_rows(
        ingest.assign_ids(ingest.prepare_exports(feed(spark, {"b": 2})), 2), LOAD_TIME
    ).withColumn("source_name", F.lit("x" * 256))
    with pytest.raises(Exception):
        publish_load(bad.withColumn("source_name", reject_over_limit("source_name")), table)
    assert read_loads(spark, table).count() == 2


def test_replay_applies_committed_runs_in_order(spark):
    lines = ingest.prepare_exports(feed(spark, {"a": 4, "b": 3}))
    log = spark.createDataFrame(
        [
            (1, "b", None, dt.datetime(2024, 1, 2), "committed", "h"),
            (2, "a", -1, dt.datetime(2024, 1, 1), "committed", "h"),
            (3, "a", None, dt.datetime(2024, 1, 3), "failed", "h"),
            (4, "a", 2, dt.datetime(2024, 1, 4), "committed", "h"),
        ],
        "run_id long, export_file string, row_limit long, started_at timestamp, status string, loader_host string",
    )
    rows = ingest.replay(lines, log).orderBy("id").collect()
    assert [r.title for r in rows] == ["a:1", "a:2", "a:3", "b:1", "b:2", "b:3", "a:1", "a:2"]
    assert [r.id for r in rows] == list(range(1, 9))
    assert rows[0].created_at == dt.datetime(2024, 1, 1)
    summary = {r.run_id: (r.lines, r.rows_added, r.repeat_load) for r in ingest.run_summary(lines, log).collect()}
    assert summary == {1: (3, 3, False), 2: (4, 3, False), 3: (4, 0, True), 4: (4, 2, True)}


def test_resume_loads_pending_files_once(spark, scratch):
    table = new_table(spark, scratch)
    from article_mart.jobs.exports import resume_pending

    lines = ingest.prepare_exports(feed(spark, {"a": 2, "b": 3, "c": 1}))
    log_location = f"{scratch}/log"
    spark.createDataFrame(
        [(1, "a", None, dt.datetime(2024, 1, 1), "committed", "h"), (2, "b", None, dt.datetime(2024, 1, 2), "failed", "h")],
        "run_id long, export_file string, row_limit long, started_at timestamp, status string, loader_host string",
    ).write.parquet(log_location)
    first = resume_pending(spark, lines, log_location, table)
    assert sorted({r.export_file for r in first.collect()}) == ["b", "c"]
    assert first.count() == 4
    second = resume_pending(spark, lines, log_location, table)
    assert second.count() == 0
    assert read_loads(spark, table).count() == 4


@pytest.mark.parametrize("limit,expected", [(None, 5), (0, 0), (2, 2), (9, 5), (-1, 4)])
def test_load_row_limit_keeps_the_head(spark, scratch, limit, expected):
    table = new_table(spark, scratch)
    report = ingest.ingest([feed(spark, {"a": 5})], table, LOAD_TIME, row_limit=limit)
    assert (report.rows_read, report.rows_inserted) == (5, expected)
    titles = [r.title for r in read_loads(spark, table).orderBy("id").collect()] if expected else []
    assert titles == [f"a:{i}" for i in range(1, expected + 1)]


def test_width_check_rejects_the_whole_load(spark, scratch):
    table = new_table(spark, scratch)
    frame = feed(spark, {"a": 2}).withColumn("source_name", F.lit("n" * 256))
    with pytest.raises(Exception):
        ingest.ingest([frame], table, LOAD_TIME, check_widths=True)
    assert ingest.largest_id(spark, table) == 0


def test_csv_files_of_both_shapes_load_in_file_order(spark, scratch):
    # Two export files made up for the test, one per header shape.
    with open(f"{scratch}/new.csv", "w", encoding="utf-8") as f:
        f.write('source,source_id,source_name,title,publishedAt\n"{x}",s1,Alpha,"one, two",2024-03-01T10:00:00Z\nB,,,"multi\nline",junk\n')
    with open(f"{scratch}/old.csv", "w", encoding="utf-8") as f:
        f.write("source,title,publishedAt\n Gamma ,third,03/04/2024\n")
    table = new_table(spark, scratch)
    report = ingest.ingest_csv_files(spark, [f"{scratch}/new.csv", f"{scratch}/old.csv"], table, LOAD_TIME)
    assert report.rows_inserted == 3
    rows = read_loads(spark, table).orderBy("id").collect()
    assert [(r.source_id, r.source_name, r.title) for r in rows] == [
        ("s1", "Alpha", "one, two"),
        (None, None, "multi\nline"),
        (None, "Gamma", "third"),
    ]
    assert rows[2].published_at == dt.datetime(2024, 3, 4)


def test_width_limits_at_their_boundaries(spark, scratch):
    table = new_table(spark, scratch)
    ok = feed(spark, {"a": 1}).withColumn("source_name", F.lit("n" * 255)).withColumn("content", F.lit("é" * 32767 + "x"))
    report = ingest.ingest([ok], table, LOAD_TIME, check_widths=True)
    assert report.rows_inserted == 1
    for column, value in (("source_name", "n" * 256), ("content", "é" * 32768)):
        bad = feed(spark, {"b": 1}).withColumn(column, F.lit(value))
        with pytest.raises(Exception):
            ingest.ingest([bad], table, LOAD_TIME, check_widths=True)
    assert read_loads(spark, table).count() == 1


def test_missing_export_file_fails_before_any_write(spark, scratch):
    table = new_table(spark, scratch)
    with pytest.raises(Exception):
        ingest.ingest_csv_files(spark, [f"{scratch}/absent.csv"], table, LOAD_TIME)
    assert ingest.largest_id(spark, table) == 0


@pytest.mark.parametrize("step", ["publish_load", "log_runs"])
def test_a_stop_during_a_load_neither_loses_nor_doubles_lines(spark, scratch, monkeypatch, step):
    from article_mart.jobs import exports

    table, log = new_table(spark, scratch), f"{scratch}/log"
    lines = ingest.prepare_exports(feed(spark, {"a": 2, "b": 3}))
    # Run log made up for the test; run 7 of an earlier loader never finished.
    spark.createDataFrame(
        [(7, "a", None, dt.datetime(2024, 1, 1), "running", "h")],
        "run_id long, export_file string, row_limit long, started_at timestamp, status string, loader_host string",
    ).write.parquet(log)
    log_runs = ingest.log_runs

    def stop(*args):
        if step == "log_runs" and args[1] == ingest.RUNNING:
            return log_runs(*args)
        raise InterruptedError

    with monkeypatch.context() as stopped:
        stopped.setattr(exports if step == "publish_load" else ingest, step, stop)
        with pytest.raises(InterruptedError):
            exports.resume_pending(spark, lines, log, table)
    assert read_loads(spark, table).count() == (0 if step == "publish_load" else 5)
    exports.resume_pending(spark, lines, log, table)
    assert exports.resume_pending(spark, lines, log, table).count() == 0
    assert sorted(r.title for r in read_loads(spark, table).collect()) == ["a:1", "a:2", "b:1", "b:2", "b:3"]
    committed = spark.read.parquet(log).where("status = 'committed'").collect()
    assert sorted(r.export_file for r in committed) == ["a", "b"] and 7 not in {r.run_id for r in committed}


def test_no_text_is_shuffled_while_csv_files_load(spark, scratch, monkeypatch):
    """Every plan of the load is looked at as it is written; no exchange carries an article's text."""
    for name in "ab":
        with open(f"{scratch}/{name}.csv", "w", encoding="utf-8") as f:
            f.write("title,content\n" + "".join(f"{name}{i},text\n" for i in range(20)))
    table, plans = new_table(spark, scratch), []
    for module, step in ((ingest, "stored"), (ingest, "append_load")):
        done = getattr(module, step)
        keep = lambda df, *args, done=done: plans.append(df._jdf.queryExecution().executedPlan().toString()) or done(df, *args)
        monkeypatch.setattr(module, step, keep)
    ingest.ingest_csv_files(spark, scratch + "/*.csv", table, LOAD_TIME)
    assert [r.title for r in read_loads(spark, table).orderBy("id").collect()] == [f"{n}{i}" for n in "ab" for i in range(20)]
    assert any("content" in plan for plan in plans)
    for plan in plans:
        lines = plan.splitlines()
        for i, line in enumerate(lines):
            if "Exchange" in line and "Broadcast" not in line:
                assert "content" not in lines[i + 1], plan


def test_files_with_repeated_or_missing_line_numbers(spark, scratch):
    lines = feed(spark, {"a": 3, "b": 3, "c": 2})
    odd = lines.where("title != 'b:2'").unionByName(lines.where("title = 'c:1'"))
    ids = {}
    for r in ingest.assign_ids(ingest.conform_all(odd), 10).collect():
        ids.setdefault(r.title, []).append(r.id)
    assert {t: sorted(i) for t, i in ids.items()} == {
        "a:1": [11], "a:2": [12], "a:3": [13], "b:1": [14], "b:3": [15], "c:1": [16, 17], "c:2": [18],
    }


def test_loaders_at_the_same_time_lose_and_double_nothing(spark, scratch):
    from concurrent.futures import ThreadPoolExecutor

    table = new_table(spark, scratch)
    ingest.ingest([feed(spark, {"old": 3})], table, LOAD_TIME)
    frames = [feed(spark, {f"{k}a": 4, f"{k}b": k + 1}) for k in range(4)]
    bad = feed(spark, {"bad": 2}).withColumn("source_name", F.lit("n" * 256))

    def load(frame):
        try:
            return ingest.ingest([frame], table, LOAD_TIME, check_widths=True)
        except Exception:
            return None

    with ThreadPoolExecutor(5) as pool:
        reports = list(pool.map(load, [*frames, bad]))
    assert reports[4] is None and [r.rows_inserted for r in reports[:4]] == [5, 6, 7, 8]
    rows = {r.id: r.title for r in read_loads(spark, table).collect()}
    assert sorted(rows) == list(range(1, 3 + 26 + 1)) and len(set(rows.values())) == 29
    for frame, report in zip(frames, reports):
        origin = ingest.line_ids(frame, report).collect()
        assert {rows[r.id] for r in origin} == {f"{r.export_file}:{r.line_no}" for r in origin}
        assert sorted(r.id for r in origin) == list(range(report.first_id, report.last_id + 1))
    assert [rows[i] for i in (1, 2, 3)] == ["old:1", "old:2", "old:3"]


def test_a_load_number_that_was_taken_meanwhile(spark, scratch):
    from article_mart.sources.article_table import append_load, table_end

    table = new_table(spark, scratch)
    end = table_end(spark, table)
    late = ingest.article_rows(ingest.assign_ids(ingest.prepare_exports(feed(spark, {"late": 2})), end[1]), LOAD_TIME)
    ingest.ingest([feed(spark, {"first": 3})], table, LOAD_TIME)
    assert append_load(late, table, end) == (2, 3)
    assert [r.title for r in read_loads(spark, table).orderBy("id").collect()] == ["first:1", "first:2", "first:3", "late:1", "late:2"]
