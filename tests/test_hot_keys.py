"""Rows of a large group meet the group's values in many tasks, and none is lost."""

from __future__ import annotations

from pyspark.sql import functions as F

from article_mart.operators.hot_keys import SLICES, for_each_slice, in_slices, slices_held


def test_each_row_meets_its_group_once(spark):
    rows = spark.range(3000).select(F.col("id").alias("item"), F.when(F.col("id") < 1000, 0).otherwise(F.col("id")).alias("key"))
    rows = in_slices(rows, "item")
    groups = for_each_slice(rows.groupBy("key").agg(F.count(F.lit(1)).alias("members"), slices_held()))
    joined = rows.join(groups, ["key", "slice"]).collect()
    assert sorted(r.item for r in joined) == list(range(3000))
    assert all(r.members == (1000 if r.key == 0 else 1) for r in joined)
    assert {r.slice for r in joined if r.key == 0} == set(range(SLICES))
    assert groups.where("key > 0").count() == 2000


def test_small_groups_can_stay_in_one_slice(spark):
    rows = in_slices(spark.range(500).withColumn("members", F.lit(500)), "id", F.ceil(F.col("members") / 1000))
    assert {r.slice for r in rows.collect()} == {0}
