"""Test helpers for building small inputs and comparing results exactly."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from keyload import TableSpec
from keyload.workspace import create_small_df

NOTES_SPEC = TableSpec(
    "test.notes", {"k": "int", "t": "int", "a": "text", "b": "text"}, ["k"], ["t"]
)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with every table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame, expected: pa.Table, rounded: Sequence[str] = ()
) -> None:
    """Assert multiset equality, including the sign of zero. Only ``rounded`` columns (double sums) are approximate."""
    assert actual.columns == expected.column_names
    actual_rows, expected_rows = (
        _count_normalized_rows(table, rounded) for table in (actual.toArrow(), expected)
    )
    surplus = sorted(actual_rows - expected_rows)
    missing = sorted(expected_rows - actual_rows)
    assert (
        not surplus and not missing
    ), f"{len(surplus)} surplus: {surplus[:3]}\n{len(missing)} missing: {missing[:3]}"


def _count_normalized_rows(table: pa.Table, rounded: Sequence[str]) -> Counter:
    def normalize(name: str, value: object) -> str:
        return f"{value:.9e}" if name in rounded and value is not None else repr(value)

    return Counter(
        tuple(normalize(name, value) for name, value in row.items())
        for row in table.to_pylist()
    )


def collect_sorted_rows(frame: DataFrame) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, frame.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def create_lines_df(
    spark: SparkSession, files: Mapping[int, Iterable[str]]
) -> DataFrame:
    rows = [
        (file_id, line_no, line)
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return create_small_df(spark, rows, "file_id bigint, line_no bigint, line string")


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write each text to its relative path under ``folder``, preserving line endings."""
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_rows_per_file(frame: DataFrame, columns: Sequence[str]) -> list[list[tuple]]:
    """Read the rows of each non-empty Parquet input of ``frame`` in on-disk order, with files sorted by name."""
    tables = [
        pq.read_table(unquote(urlparse(uri).path), columns=list(columns))
        for uri in sorted(frame.inputFiles())
    ]
    return [list(zip(*table.to_pydict().values())) for table in tables if len(table)]


def uncommit_last_batch(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a stream stopping just before committing its last batch."""
    commit = max((checkpoint / "commits").glob("[0-9]"))
    commit.unlink()
    commit.with_name(f".{commit.name}.crc").unlink(missing_ok=True)


def plan_of(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def jobs_started(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the ``with`` block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
