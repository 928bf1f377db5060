"""Readers see one whole release at a time, and a bad one can be taken back."""

from __future__ import annotations

import datetime as dt

import pytest

from article_mart.operators import publish
from article_mart.sources import releases
from tests.test_star import EXAMPLE, STAMP, articles

DAY = dt.datetime(2025, 1, 1)


def published(spark, root, rows, day=DAY):
    return releases.publish_release(spark, root, lambda to: publish.rebuild_star(articles(spark, rows), to, STAMP), day)


def test_a_release_is_seen_whole_or_not_at_all(spark, scratch):
    assert releases.current_release(spark, scratch) is None
    with pytest.raises(releases.NoSuchRelease):
        releases.read_release(spark, scratch)
    first = published(spark, scratch, EXAMPLE)
    releases.make_current(spark, scratch, first, DAY)
    reader = releases.read_release(spark, scratch)
    second = published(spark, scratch, [(9, "z", "Zeta", "win", dt.datetime(2025, 5, 5))])
    assert releases.current_release(spark, scratch) == first
    releases.use_release(spark, scratch)
    assert spark.sql("SELECT count(*) FROM fact_articles JOIN dim_source USING (source_id)").first()[0] >= 4
    releases.make_current(spark, scratch, second, DAY)
    now = releases.read_release(spark, scratch)
    assert [r.source_name for r in now["dim_source"].collect()] == ["Zeta"]
    assert now["fact_articles"].count() == now["dim_date"].count() == 1
    assert reader["fact_articles"].count() == 4, "an open reader keeps its release"
    assert releases.take_back(spark, scratch, DAY) == first
    with pytest.raises(releases.NoSuchRelease):
        releases.take_back(spark, scratch, DAY) and releases.take_back(spark, scratch, DAY)


def test_a_publish_that_fails_changes_nothing(spark, scratch):
    first = published(spark, scratch, EXAMPLE)
    releases.make_current(spark, scratch, first, DAY)

    def stops_halfway(to):
        spark.range(1).write.parquet(f"{to}/dim_date")

    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        releases.publish_release(spark, scratch, stops_halfway, DAY)
    assert releases.current_release(spark, scratch) == first
    assert published(spark, scratch, EXAMPLE) == first + 1
    with pytest.raises(releases.NoSuchRelease):
        releases.make_current(spark, scratch, 7, DAY)


def test_releases_unused_for_a_month_are_retired(spark, scratch):
    for day in range(3):
        releases.make_current(spark, scratch, published(spark, scratch, EXAMPLE, DAY), DAY + dt.timedelta(days=20 * day))
    # The first was current until day 20, the second until day 40.
    assert len(releases.retire_releases(spark, scratch, DAY + dt.timedelta(days=51))) == 1
    with pytest.raises(releases.NoSuchRelease):
        releases.read_release(spark, scratch, 1)
    assert releases.read_release(spark, scratch, 2)["fact_articles"].count() == 4
    assert releases.retire_releases(spark, scratch, DAY + dt.timedelta(days=51)) == []
    assert releases.take_back(spark, scratch, DAY + dt.timedelta(days=52)) == 2
