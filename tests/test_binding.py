"""Tests that invalid table specs and bindings are rejected before any Spark work starts."""

from __future__ import annotations

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from keyload import Action, Binding, LoadRefused, TableSpec
from keyload.functions.convert import to_boolean

COLUMNS = {
    "site": "text",
    "day": "int",
    "slot": "int",
    "level": "double",
    "is_open": "boolean",
    "fee": "decimal(4,2)",
}
SPEC = TableSpec("shop.stock", COLUMNS, ["site"], ["day", "slot"])


@pytest.mark.parametrize(
    ("change", "complaint"),
    [
        ({"name": "stock"}, "keyspace.table"),
        ({"name": "../shop.stock"}, "keyspace.table"),
        ({"columns": {**COLUMNS, "_token": "bigint"}}, "column names"),
        ({"columns": {**COLUMNS, "Site": "text"}}, "only in case"),
        ({"partition_key": ["town"]}, "not columns"),
        ({"clustering": ["day", "site"]}, "repeats"),
        ({"descending": ["level"]}, "clustering"),
    ],
)
def test_rejects_invalid_table_spec(change, complaint):
    with pytest.raises(LoadRefused, match=complaint):
        replace(SPEC, **change)


def test_table_spec_accepts_spark_schema():
    schema = StructType([StructField("id", LongType())])
    assert TableSpec("a.b", schema, ["id"]) == TableSpec("a.b", {"id": "LONG"}, ("id",))


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        ({"columns": []}, "at least one"),
        ({"columns": [*SPEC.key, "Level"]}, "no columns"),
        ({"columns": [*SPEC.key, "day"]}, "more than once"),
        ({"columns": ["site", "day", "level"]}, "not bound"),
        ({"columns": [*SPEC.key, "is_open"]}, "needs a converter"),
        ({"sep": "::"}, "separator"),
        ({"reader": "quoted"}, "reader"),
        ({"converters": {"is_open": to_boolean}}, "no field feeds"),
        ({"constants": {"day": 1}}, "more than once"),
        ({"constants": {"level": "high"}}, "does not fit"),
        ({"constants": {"level": True}}, "does not fit"),
        ({"constants": {"fee": Decimal("100")}}, "does not fit"),
        ({"constants": {"fee": Decimal("0.125")}}, "does not fit"),
        ({"columns": ["site", "day"], "constants": {"slot": 2**31}}, "does not fit"),
        ({"columns": ["site", "day"], "constants": {"slot": None}}, "cannot be"),
        ({"columns": ["day", "slot"], "constants": {"site": ""}}, "cannot be"),
        ({"columns": ["site", "slot"], "action": Action.DELETE}, "leading key columns"),
        (
            {"columns": [*SPEC.key, "level"], "action": Action.DELETE},
            "leading key columns",
        ),
    ],
)
def test_rejects_invalid_binding(arguments, complaint):
    with pytest.raises(LoadRefused, match=complaint):
        Binding(SPEC, **{"columns": SPEC.key, **arguments})


def test_constants_can_bind_key_columns_and_columns_without_converter():
    binding = Binding(
        SPEC,
        ["day", "slot"],
        constants={"site": "north", "is_open": True, "fee": Decimal("99.50")},
    )
    assert binding.bound == ("day", "slot", "site", "is_open", "fee")
