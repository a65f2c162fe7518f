"""The store's catalog of target tables."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast

from keyload.errors import LoadRefused
from keyload.plans.spec import IDENTIFIER_PATTERN, TableSpec
from keyload.workspace import create_small_df

MAX_CATALOG_COLUMNS = 200_000

# Store types mapped to Spark types, split by whether a text field can be converted to them.
LOADABLE_TYPES = {
    "int": "int",
    "bigint": "bigint",
    "float": "float",
    "double": "double",
    "text": "string",
}
OTHER_TYPES = {
    "timestamp": "timestamp_ntz",
    "date": "date",
    "boolean": "boolean",
    "decimal": "decimal(38,18)",
    "blob": "binary",
    "list<text>": "array<string>",
}


class Catalog:
    """Target table schemas, collected to the driver because they determine which plans are built.

    Args:
        target_columns: one row per column, with ``target_table``, ``column_name``, ``column_no``,
            ``column_type`` and ``key_role`` (``partition``, ``clustering`` or null).
    """

    def __init__(self, target_columns: DataFrame):
        rows = target_columns.limit(MAX_CATALOG_COLUMNS + 1).collect()
        if len(rows) > MAX_CATALOG_COLUMNS:
            raise LoadRefused(
                f"the catalog has over {MAX_CATALOG_COLUMNS} columns; pass only the keyspaces in use"
            )
        self._targets: dict[str, list[Row]] = defaultdict(list)
        for row in sorted(rows, key=lambda row: (row.column_no, row.column_name)):
            self._targets[row.target_table].append(row)

    def column_names(self, target: str) -> list[str]:
        """Return the original, unsanitized column names of ``target`` in table order."""
        if target not in self._targets:
            raise LoadRefused(f"the catalog has no table {target!r}")
        return [column.column_name for column in self._targets[target]]

    def spec(self, target: str) -> TableSpec:
        """Build the :class:`TableSpec` used to write ``target``.

        Types with no Spark equivalent map to string and cannot be loaded from a field. The store also allows names
        that are invalid as directories or Spark columns, or differ only in case. These are sanitized and hash-suffixed.
        """
        name_counts = Counter(name.lower() for name in self.column_names(target))
        type_mapping = LOADABLE_TYPES | OTHER_TYPES
        columns = {
            _sanitize_name(
                column.column_name,
                is_ambiguous=name_counts[column.column_name.lower()] > 1,
            ): column
            for column in self._targets[target]
        }
        return TableSpec(
            ".".join(map(_sanitize_name, target.split(".", 1))),
            {
                name: type_mapping.get(column.column_type, "string")
                for name, column in columns.items()
            },
            partition_key=[
                name
                for name, column in columns.items()
                if column.key_role == "partition"
            ],
            clustering=[
                name
                for name, column in columns.items()
                if column.key_role not in (None, "partition")
            ],
        )

    def by_target(self, spark: SparkSession) -> DataFrame:
        """Return one row per target, with its key columns and column types in table order, hinted for broadcast."""
        rows = [
            (
                target,
                [(column.column_name, column.column_type) for column in columns],
                [
                    column.column_name
                    for column in columns
                    if column.key_role is not None
                ],
            )
            for target, columns in self._targets.items()
        ]
        schema = "target_table string, column_types map<string, string>, key_columns array<string>"
        return broadcast(create_small_df(spark, rows, schema))


def _sanitize_name(name: str, is_ambiguous: bool = False) -> str:
    if re.fullmatch(IDENTIFIER_PATTERN, name) and not is_ambiguous:
        return name
    parts = re.findall(IDENTIFIER_PATTERN, name) or ["name"]
    return "_".join([*parts, hashlib.sha256(name.encode()).hexdigest()[:12]])
