"""Read-only comparisons between records, and between records and the stored table.

Values use Spark's null-safe equality (``<=>``): NaN equals NaN, -0.0 equals 0.0, and null equals only null.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, least, max_by, struct

from keyload.operators.merge import get_latest_records
from keyload.operators.records import POSITION, read_records
from keyload.operators.routing import route_rows
from keyload.operators.skew import lookup_join
from keyload.plans.binding import Binding
from keyload.plans.ring import Ring
from keyload.plans.spec import TableSpec
from keyload.workspace import create_small_df

# Possible outcomes when reconciling a key between the input files and the table.
RECONCILE_CONDITIONS = {
    "n_equal": "_expected = _stored",
    "n_different": "_expected != _stored",
    "n_missing": "_stored IS NULL",
    "n_extra": "_expected IS NULL",
}


def _get_bound_value_columns(records_df: DataFrame, spec: TableSpec) -> list[str]:
    return [name for name in spec.values if name in records_df.columns]


def count_versions(records_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the latest record for each key, with the key's number of writes and distinct versions."""
    value_cols = _get_bound_value_columns(records_df, spec)
    # Grouping normalizes -0.0 to 0.0, so also carry the original values in a struct.
    versions_df = records_df.groupBy(*spec.key, *value_cols).agg(
        max_by(struct(POSITION, *value_cols), POSITION).alias("_last"),
        count("*").alias("_writes"),
    )
    aggregations = {"n_writes": F.sum("_writes"), "n_versions": count("*")}
    latest_df = get_latest_records(
        versions_df.select(*spec.key, "_last.*", "_writes"),
        spec.key,
        [POSITION, *value_cols],
        aggregations,
    )
    return latest_df.select(*records_df.columns, *aggregations)


def find_stale_arrivals(
    records_df: DataFrame, spec: TableSpec, arrival_col: str
) -> DataFrame:
    """Return the keys whose latest values by arrival order differ from their latest values by input order.

    Nulls in ``arrival_col`` sort first, and ties are broken by input order.
    """
    values = struct(*_get_bound_value_columns(records_df, spec))
    record = struct(values.alias("values"), POSITION, col(arrival_col).alias("arrival"))
    latest_df = records_df.groupBy(*spec.key).agg(
        max_by(record, POSITION).alias("_right"),
        max_by(record, struct(arrival_col, POSITION)).alias("_stale"),
    )
    return latest_df.filter("_right.values != _stale.values").selectExpr(
        *(f"`{name}`" for name in spec.key),
        f"_right.{POSITION}.*",
        f"_stale.{POSITION}.file_id AS stale_file_id",
        f"_stale.{POSITION}.line_no AS stale_line_no",
        f"_stale.arrival AS `stale_{arrival_col}`",
    )


def _pair_stored_and_expected(
    stored_df: DataFrame, records_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Pair each key's bound values from its latest record (``_expected``) and from the table (``_stored``).

    Either side may be null. A single aggregation both deduplicates and pairs the records, whereas a join would
    shuffle them twice.
    """
    values = struct(*_get_bound_value_columns(records_df, spec))
    combined_df = records_df.select(
        *spec.key, POSITION, values.alias("_expected")
    ).unionByName(
        stored_df.select(*spec.key, values.alias("_stored")), allowMissingColumns=True
    )
    return combined_df.groupBy(*spec.key).agg(
        F.max(POSITION).alias(POSITION),
        max_by("_expected", POSITION).alias("_expected"),
        first("_stored", ignorenulls=True).alias("_stored"),
    )


def _find_differences(
    paired_df: DataFrame,
    spec: TableSpec,
    value_cols: Sequence[str],
    *passthrough_cols: str,
) -> DataFrame:
    """Return the keys whose ``_stored`` and ``_expected`` values differ, with the change kind and changed columns."""
    is_unpaired = "_stored IS NULL OR _expected IS NULL"
    changed_column_exprs = [
        f"if({is_unpaired} OR NOT _stored.`{name}` <=> _expected.`{name}`, '{name}', NULL)"
        for name in sorted(value_cols)
    ]
    return paired_df.filter("NOT _stored <=> _expected").select(
        *spec.key,
        expr(
            "if(_stored IS NULL, 'insert', if(_expected IS NULL, 'delete', 'update')) AS change_kind"
        ),
        expr(
            f"array_compact(CAST(array({', '.join(changed_column_exprs)}) AS array<string>)) AS changed_columns"
        ),
        *passthrough_cols,
    )


def build_change_feed(
    stored_df: DataFrame, records_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the keys that loading ``records_df`` would insert or update, with the columns that would change."""
    incoming_df = _pair_stored_and_expected(stored_df, records_df, spec).filter(
        "_expected IS NOT NULL"
    )
    return _find_differences(
        incoming_df, spec, _get_bound_value_columns(records_df, spec), f"{POSITION}.*"
    )


def compare_tables(
    before_df: DataFrame, after_df: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the keys inserted, updated or deleted between two table snapshots, with the changed columns."""
    values = struct(*spec.values)
    old_df = before_df.select(*spec.key, values.alias("_stored"))
    new_df = after_df.select(*spec.key, values.alias("_expected"))
    return _find_differences(
        old_df.join(new_df, list(spec.key), "full"), spec, spec.values
    )


def reconcile_ranges(
    stored_df: DataFrame, records_df: DataFrame, spec: TableSpec, ring: Ring
) -> DataFrame:
    """Compare ``records_df`` with the table, counting equal, different, missing and extra keys per token range."""
    counts = [
        expr(f"count_if({condition}) AS {name}")
        for name, condition in RECONCILE_CONDITIONS.items()
    ]
    partition_counts_df = (
        _pair_stored_and_expected(stored_df, records_df, spec)
        .groupBy(*spec.partition_key)
        .agg(*counts)
    )
    all_ranges_df = create_small_df(
        stored_df.sparkSession,
        zip(ring.tokens, ring.nodes),
        "ring_token bigint, node_name string",
    )
    routed_df = route_rows(partition_counts_df, spec.partition_key, ring).unionByName(
        all_ranges_df, allowMissingColumns=True
    )
    return routed_df.groupBy("ring_token", "node_name").agg(
        *(expr(f"coalesce(sum({n}), 0) AS {n}") for n in RECONCILE_CONDITIONS)
    )


def find_rows_matching_deletes(
    stored_df: DataFrame, deletes: Sequence[tuple[DataFrame, Binding]]
) -> DataFrame:
    """Return the stored rows matched by delete lines, with the match count and the position of the first match."""
    spec = deletes[0][1].table
    joined_df = stored_df
    match_cols = []
    for lines_df, binding in deletes:
        join_key = binding.key
        remaining_key = spec.key[len(binding.key) :]
        match_cols.append(f"_match{len(match_cols)}")
        match_stats = struct(
            count("*").alias("n"), F.min(POSITION).alias("first")
        ).alias(match_cols[-1])
        delete_keys_df = (
            read_records(lines_df, binding).groupBy(*join_key).agg(match_stats)
        )
        joined_df = lookup_join(
            joined_df, delete_keys_df, join_key, remaining_key, "left"
        )
    n_matches = reduce(add, [expr(f"coalesce({name}.n, 0)") for name in match_cols])
    first_position = reduce(least, [col(f"{name}.first") for name in match_cols])
    matched_df = joined_df.select(
        *spec.columns, n_matches.alias("n_matches"), first_position.alias(POSITION)
    ).filter("n_matches > 0")
    return matched_df.select(*spec.columns, "n_matches", f"{POSITION}.*")
