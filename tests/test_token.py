from __future__ import annotations

import math
import random

import duckdb
import pytest

from keyload import LoadRefused, with_token
from keyload.queries import dataset_sql
from keyload.workspace import create_small_df
from tests.support import (
    assert_same_rows,
    plan_of,
    collect_sorted_rows,
    session_settings,
)

BOUNDARY_VALUES = {
    "int": [None, 0, 1, -1, 127, 128, 255, 2**31 - 1, -(2**31)],
    "bigint": [None, 0, -1, 128, 2**32, 2**53 + 1, 2**63 - 1, -(2**63)],
    "double": [None, 0.0, -0.0, 0.005, 5e-324, math.inf, math.nan, -math.nan],
    "text": [
        None,
        "",
        "\0",
        "é" * 5000,
        *("\N{GRINNING FACE}" + "x" * size for size in range(40)),
    ],
}


def random_value(rng: random.Random, data_type: str) -> object:
    if rng.random() < 0.3:
        return rng.choice(BOUNDARY_VALUES[data_type])
    return {
        "int": rng.getrandbits(32) - 2**31,
        "bigint": rng.getrandbits(64) - 2**63,
        "double": rng.uniform(-9, 9),
        "text": "".join(rng.choices("aZ é\N{EURO SIGN}", k=rng.randrange(30))),
    }[data_type]


def test_tokens_match_known_values(spark):
    keys_df = create_small_df(spark, [(key,) for key in range(4)], "key int")
    expected_tokens = [
        -3485513579396041028,
        -4069959284402364209,
        -3248873570005575792,
        9010454139840013625,
    ]
    assert collect_sorted_rows(with_token(keys_df, ["key"])) == list(
        enumerate(expected_tokens)
    )
    assert collect_sorted_rows(with_token(spark.range(1, 2), ["id"])) == [
        (1, 6292367497774912474)
    ]


def test_ascii_text_token_matches_published_test_vector(spark):
    keys_df = create_small_df(
        spark, [("The quick brown fox jumps over the lazy dog",)], "key string"
    )
    assert (
        with_token(keys_df, ["key"], "token").first().token % 2**64
        == 0xE34BBC7BBC071B6C
    )


@pytest.mark.parametrize(
    "kinds",
    [
        "int",
        "bigint",
        "double",
        "text",
        "int int",
        "bigint int",
        "bigint bigint",
        "text bigint",
        "int int int",
    ],
)
def test_tokens_match_sql_reference_implementation(spark, kinds):
    rng = random.Random(kinds)
    key_types = {f"key{i}": data_type for i, data_type in enumerate(kinds.split())}
    ddl = ", ".join(
        f"{name} {data_type.replace('text', 'string')}"
        for name, data_type in key_types.items()
    )
    keys_df = create_small_df(
        spark,
        [
            [random_value(rng, data_type) for data_type in key_types.values()]
            for _ in range(600)
        ],
        ddl,
    )
    with duckdb.connect() as connection:
        connection.register("source", keys_df.toArrow())
        expected = connection.sql(
            f"FROM {dataset_sql.with_token('source', key_types)}"
        ).to_arrow_table()
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_same_rows(
            with_token(keys_df.repartition(2), list(key_types), "token"), expected
        )


def test_integer_keys_are_hashed_without_python_udf(spark):
    assert "Python" not in plan_of(
        with_token(spark.range(9).selectExpr("id", "int(id) AS other"), ["id", "other"])
    )


def test_filter_on_token_evaluates_hash_udf_once(spark):
    hashed_df = with_token(
        spark.range(9).selectExpr("string(id) AS key"), ["key"], "token"
    )
    assert plan_of(hashed_df.filter("token > 0")).count("ArrowEvalPython") == 1


@pytest.mark.parametrize("key", [[], ["flag"]])
def test_empty_or_unsupported_keys_are_rejected(spark, key):
    with pytest.raises(LoadRefused):
        with_token(spark.range(1).selectExpr("true AS flag"), key)
