"""Test that the skew-handling operators match the equivalent plain window or join."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, spark_partition_id

from keyload.operators import skew
from tests.support import plan_of, collect_sorted_rows, session_settings


@pytest.fixture(autouse=True)
def many_slices(spark, monkeypatch):
    monkeypatch.setattr(skew, "HOT_GROUP_ROWS", 100)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        yield


@pytest.fixture
def rows(spark) -> DataFrame:
    """Return a skewed DataFrame in which group -1 holds a third of the rows and group -2 a sixth."""
    group_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 6 = 1 THEN -2 ELSE id % 50 END AS grp"
    )
    return spark.range(1200).selectExpr(group_expr, "xxhash64(id) AS value")


def test_row_number_matches_window_across_partitions(rows):
    expected_df = rows.withColumn(
        "place", F.row_number().over(Window.partitionBy("grp").orderBy(desc("value")))
    )
    numbered_df = skew.with_row_number(rows, ["grp"], [desc("value")], "place")
    assert collect_sorted_rows(numbered_df) == collect_sorted_rows(expected_df)
    assert (
        numbered_df.withColumn("task", spark_partition_id())
        .filter("grp = -1")
        .select("task")
        .distinct()
        .count()
        > 1
    )


def test_lag_matches_window_across_partitions(rows):
    expected_df = rows.withColumn(
        "before", lag("value").over(Window.partitionBy("grp").orderBy("value"))
    )
    assert collect_sorted_rows(
        skew.with_lag(rows, ["grp"], "value", "before")
    ) == collect_sorted_rows(expected_df)


def test_prefix_sum_avoids_single_partition_shuffle(spark):
    prefix_sums_df, grand_total = skew.with_prefix_sum(
        spark.range(100), ["id"], "id", "before"
    )
    assert "SinglePartition" not in plan_of(prefix_sums_df)
    assert (collect_sorted_rows(prefix_sums_df), grand_total) == (
        [(i, sum(range(i))) for i in range(100)],
        4950,
    )


def test_hot_group_beyond_max_hot_groups_is_numbered_correctly(rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_GROUPS", 1)
    assert collect_sorted_rows(skew.SkewedGroups(rows, ["grp"], 100).keys()) == [(-1,)]
    row_numbers_df = (
        skew.with_row_number(rows, ["grp"], ["value"], "place")
        .filter("grp = -2")
        .select("place")
    )
    assert collect_sorted_rows(row_numbers_df) == [
        (row_number,) for row_number in range(1, 201)
    ]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, rows, how):
    lookup_df = spark.range(-3, 60).selectExpr("id div 2 AS grp", "id AS fact")
    assert collect_sorted_rows(
        skew.salted_join(rows, lookup_df, ["grp"], ["value"], how)
    ) == collect_sorted_rows(rows.join(lookup_df, "grp", how))


def test_salted_join_spreads_hot_key_across_partitions(spark, rows):
    joined_df = skew.salted_join(
        rows, spark.range(-1, 0).withColumnRenamed("id", "grp"), ["grp"], ["value"]
    )
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 200
    )


def test_lookup_join_broadcasts_only_below_size_threshold(spark, rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10_000)

    def is_broadcast(n_rows: int, text_size: int) -> bool:
        lookup_df = spark.range(n_rows).selectExpr(
            "id AS grp", f"repeat('x', {text_size}) AS fact"
        )
        return "Broadcast" in plan_of(
            skew.lookup_join(rows, lookup_df, ["grp"], ["value"])
        )

    assert (
        is_broadcast(10, 1) and not is_broadcast(1000, 1) and not is_broadcast(10, 2000)
    )
