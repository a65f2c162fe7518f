"""Test that every merge strategy matches a sequential replay of a random change log."""

from __future__ import annotations

import random
from collections.abc import Sequence
from typing import NamedTuple

import pytest
from pyspark.sql import SparkSession

from keyload import Action, Binding, Table, TableSpec, load
from keyload.jobs.load import Sources
from keyload.workspace import create_small_df
from tests.support import collect_sorted_rows

SPEC = TableSpec(
    "test.cells", dict.fromkeys("ktuab", "int"), ["k"], ["t", "u"], descending=["t"]
)
WRITE_BINDINGS = [
    Binding(SPEC, "ktua", constants={"b": None}),
    Binding(SPEC, "bktu", action=Action.UPDATE),
]
DELETE_BINDINGS = [
    Binding(SPEC, SPEC.key[:prefix_len], action=Action.DELETE)
    for prefix_len in (1, 2, 3)
]
EXISTING_ROWS = [
    (k, t, u, 100, 200) for k in range(8) for t in range(3) for u in range(2)
]

# Lower the size thresholds so that a small table exercises the large-table code paths.
THRESHOLD_OVERRIDES = {
    "small table": {},
    "large table": {"keyload.table.LARGE_TABLE_BYTES": 0},
    "large changes": {
        "keyload.table.LARGE_TABLE_BYTES": 0,
        "keyload.operators.skew.MAX_BROADCAST_BYTES": 0,
    },
}


class ChangeRecord(NamedTuple):
    line_no: int
    binding: Binding
    values: dict[str, int]


def generate_change_log(bindings: Sequence[Binding], size: int) -> list[ChangeRecord]:
    rng = random.Random(size)
    upper_bounds = {"k": 7, "t": 3, "u": 3, "a": 99, "b": 99}
    sampled_bindings = rng.choices(
        bindings, [len(binding.columns) ** 2 for binding in bindings], k=size
    )
    return [
        ChangeRecord(
            line_no,
            binding,
            {name: rng.randrange(upper_bounds[name]) for name in binding.columns},
        )
        for line_no, binding in enumerate(sampled_bindings)
    ]


def replay_change_log(log: Sequence[ChangeRecord]) -> list[tuple]:
    rows = {row[:3]: dict(zip(SPEC.columns, row)) for row in EXISTING_ROWS}
    for _, binding, values in log:
        key_prefix = tuple(values[name] for name in SPEC.key if name in values)
        if binding.action == Action.DELETE:
            rows = {
                key: row
                for key, row in rows.items()
                if key[: len(key_prefix)] != key_prefix
            }
        else:
            rows.setdefault(key_prefix, dict.fromkeys(SPEC.columns)).update(
                values, **binding.constants
            )
    return [tuple(row.values()) for _, row in sorted(rows.items())]


def build_sources(
    spark: SparkSession, log: Sequence[ChangeRecord], bindings: Sequence[Binding]
) -> Sources:
    def build_lines(binding: Binding) -> list[tuple]:
        return [
            (1, line_no, ",".join(map(str, values.values())))
            for line_no, change_binding, values in log
            if change_binding is binding
        ]

    return [
        (
            create_small_df(
                spark, build_lines(binding), "file_id long, line_no long, line string"
            ),
            binding,
        )
        for binding in bindings
    ]


@pytest.fixture
def stored(spark, tmp_path):
    create_small_df(spark, EXISTING_ROWS, SPEC.ddl).coalesce(1).write.parquet(
        f"{tmp_path}/stored"
    )
    return lambda token_sorted=False: Table.adopt(
        spark, str(tmp_path), SPEC, f"{tmp_path}/stored", token_sorted
    )


@pytest.fixture(params=THRESHOLD_OVERRIDES)
def any_size(request, monkeypatch):
    for name, limit in THRESHOLD_OVERRIDES[request.param].items():
        monkeypatch.setattr(name, limit)


@pytest.mark.parametrize("token_sorted", [False, True])
def test_mixed_upserts_and_deletes_match_replay(spark, stored, any_size, token_sorted):
    log = generate_change_log(WRITE_BINDINGS + DELETE_BINDINGS, 150)
    assert collect_sorted_rows(
        load(
            stored(token_sorted),
            build_sources(spark, log, WRITE_BINDINGS + DELETE_BINDINGS),
        ).table.read()
    ) == replay_change_log(log)


def test_delete_only_load_matches_replay(spark, stored, any_size):
    log = generate_change_log(DELETE_BINDINGS, 14)
    assert collect_sorted_rows(
        load(stored(), build_sources(spark, log, DELETE_BINDINGS)).table.read()
    ) == replay_change_log(log)


@pytest.mark.parametrize("settled_after", [(), (0, 1)])
def test_out_of_order_deferred_loads_match_replay_regardless_of_compaction(
    spark, stored, settled_after
):
    log = generate_change_log(WRITE_BINDINGS + DELETE_BINDINGS, 151)
    table = stored(token_sorted=True)
    for batch_index in (2, 0, 4, 1, 3):
        table = load(
            table,
            build_sources(spark, log[batch_index::5], WRITE_BINDINGS + DELETE_BINDINGS),
            rewrite=False,
        ).table
        table = table.compact() if batch_index in settled_after else table
    assert collect_sorted_rows(table.latest().read()) == replay_change_log(log)

    compacted = table.compact()
    assert compacted.version.is_sorted and not compacted.version.has_pending
    assert collect_sorted_rows(compacted.read()) == replay_change_log(log)
