"""Physical plans: pruned scans, partial aggregation, no Python evaluation, no fan-out join."""

from __future__ import annotations

import re

from article_mart.operators import star
from article_mart.plans import summaries
from article_mart.sources.tables import read_articles


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_date_dimension_scan_reads_only_the_publication_time(spark, sf0001):
    plan = plan_of(star.dim_date(star.with_date_parts(read_articles(spark, sf0001))))
    schemas = read_schemas(plan)
    assert schemas and all(s == "published_at:timestamp_ntz" for s in schemas)


def test_source_dimension_scan_skips_the_bodies(spark, sf0001):
    plan = plan_of(star.dim_source(read_articles(spark, sf0001)))
    assert all("content" not in s and "title" not in s for s in read_schemas(plan))


def test_monthly_summary_combines_before_the_shuffle(spark, sf0001):
    plan = plan_of(summaries.by_month(read_articles(spark, sf0001)))
    assert "partial_count" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "content" in plan  # the label needs the body, and only the scan reads it


def test_source_summary_has_no_join(spark, sf0001):
    plan = plan_of(summaries.by_source(read_articles(spark, sf0001)))
    assert "Join" not in plan


def test_filters_reach_the_scan(spark, sf0001):
    df = read_articles(spark, sf0001).where("source_id = 'x'").select("id")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(source_id), EqualTo(source_id,x)]" in plan


def test_lexicon_reports_read_the_text_once_and_never_join(spark, sf0001):
    from article_mart.plans import articles as reports

    data = read_articles(spark, sf0001)
    for build in (reports.lexicon_word_frequency, reports.source_lexicon_drift):
        plan = plan_of(build(data))
        assert plan.count("lower(concat_ws") == 1
        assert "partial_" in plan
        assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_author_tone_aggregates_once_and_reads_only_what_it_needs(spark, sf0001):
    from article_mart.plans.articles import author_tone_vs_outlet

    plan = plan_of(author_tone_vs_outlet(read_articles(spark, sf0001)))
    assert "Join" not in plan and "partial_count" in plan
    schemas = read_schemas(plan)
    assert len(schemas) == 1
    assert {f.split(":")[0] for f in schemas[0].split(",")} == {
        "source_id",
        "author",
        "title",
        "description",
        "content",
    }
