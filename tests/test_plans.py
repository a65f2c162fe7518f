"""Check the physical plan properties that let the jobs scale on a cluster."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from keyload import Action, Binding, TableSpec, with_token
from keyload.operators.changes import records_to_changes
from keyload.operators.layout import sort_by_token
from keyload.operators.merge import apply_changes, apply_to_named_rows
from keyload.operators.records import validate_lines
from keyload.operators.routing import route_rows
from keyload.queries import audits, dataset, estimates, placement, scans
from keyload.queries.dataset import BULK_DUMP, PARTICLE
from tests.support import create_lines_df, plan_of, collect_sorted_rows


def get_shuffle_partitionings(df: DataFrame) -> list[str]:
    return re.findall(r"\bExchange (\w+)", plan_of(df))


@pytest.fixture
def records(spark, sample_dir) -> DataFrame:
    return dataset.read_dump_records(spark, sample_dir, BULK_DUMP)


@pytest.fixture
def stored(spark, sample_dir) -> DataFrame:
    return dataset.read_stored_rows(spark, sample_dir)


@pytest.mark.parametrize(
    "job", [scans.scan_collapse, scans.cast_to_schema, scans.reader_disagreement]
)
def test_scans_use_no_shuffle_or_python_udf(spark, sample_dir, job):
    df = job(spark, sample_dir)
    assert not get_shuffle_partitionings(df) and "Python" not in plan_of(df)


def test_filter_does_not_duplicate_conversion_expressions(records):
    assert (
        plan_of(records.filter("xcoord > 0 AND subdom > 0")).count("RLIKE")
        == plan_of(records).count("RLIKE")
        == 11
    )


def test_unused_columns_are_pruned(spark, sample_dir):
    assert "ReadSchema: struct<part_id:bigint>" in plan_of(
        placement.route_to_replicas(spark, sample_dir)
    )
    assert "ReadSchema: struct<line:string>" in plan_of(
        estimates.approx_key_counts(spark, sample_dir)
    )


def test_sort_by_token_uses_one_shuffle_without_range_sampling(stored, monkeypatch):
    monkeypatch.setattr("keyload.operators.layout.MIN_FILE_ROWS", 100)
    assert get_shuffle_partitionings(sort_by_token(stored, PARTICLE)) == [
        "shufflepartitionidpassthrough"
    ]


def test_merge_uses_partial_aggregation_before_single_shuffle(records, stored):
    merged_df = apply_changes(stored, records_to_changes(records, PARTICLE))
    assert (
        get_shuffle_partitionings(merged_df) == ["hashpartitioning"]
        and "partial_max_by" in plan_of(merged_df).split("Exchange")[1]
    )


def test_small_load_does_not_shuffle_unmatched_rows(records, stored):
    plan = plan_of(apply_to_named_rows(stored, records_to_changes(records, PARTICLE)))
    assert not re.search(r"\bExchange", plan[plan.index("LeftAnti") :])


def test_small_delete_set_is_broadcast(records, stored):
    plan = plan_of(
        apply_changes(
            stored,
            records_to_changes(
                records.select("_position", "part_id"), PARTICLE, Action.DELETE
            ),
        )
    )
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_routing_uses_hash_join_without_shuffle(spark, sample_dir, stored):
    routed_df = route_rows(
        stored, ["part_id"], dataset.read_current_ring(spark, sample_dir)
    )
    assert not get_shuffle_partitionings(routed_df) and "NestedLoop" not in plan_of(
        routed_df
    )


def test_token_filter_is_pushed_down_to_sorted_files(spark, stored):
    table = dataset.create_table(spark, PARTICLE, "sorted", token_sorted=True).write(
        stored
    )
    assert "GreaterThan(_token,0)" in plan_of(
        table.read_with_token().filter("token > 0")
    )


@pytest.mark.usefixtures("all_code_is_compiled")
def test_codegen_compiles_when_hashing_or_flagging_parsed_records(
    spark, sample_dir, records
):
    route_rows(
        records, ["part_id"], dataset.read_current_ring(spark, sample_dir)
    ).collect()
    with_token(records, ["part_id", "subdom"]).collect()
    audits.flag_implausible_records(spark, sample_dir).collect()


@pytest.mark.usefixtures("all_code_is_compiled")
def test_codegen_compiles_for_wide_schema(spark):
    spec = TableSpec(
        "test.wide", {f"level{i}": "double" for i in range(40)}, ["level0"]
    )
    lines_df = create_lines_df(
        spark, {1: [",".join(map(str, range(40))), "1," * 39 + "x"]}
    ).repartition(1)
    validated_df = validate_lines(lines_df, Binding(spec, spec.columns)).select(
        "verdict", "column_name", "record"
    )
    (_, invalid_column, _), (_, _, record) = collect_sorted_rows(validated_df)
    assert (invalid_column, record) == ("level39", tuple(range(40)))
