"""A versioned, keyed table stored as Parquet folders under ``<root>/<keyspace>/<table>``.

Data files are immutable. Each write goes to a new folder and is committed by publishing a small JSON manifest
in ``_versions`` that lists the added folders. Readers see the previous version until the commit, so an
interrupted run has no effect, and rows, quarantined lines and progress markers are updated atomically.
"""

from __future__ import annotations

import json
import posixpath
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from keyload.errors import ConcurrentCommit, LoadRefused
from keyload.filesystem import FileSystem
from keyload.functions.token import TOKEN_COLUMN, validate_partition_key, with_token
from keyload.operators.changes import (
    ChangeCounts,
    ChangeSet,
    ChangeKind,
    build_changes_ddl,
)
from keyload.operators.layout import sort_by_token
from keyload.operators.merge import (
    apply_changes,
    apply_to_named_rows,
    compact_changes,
    resolve_row_histories,
    build_row_histories,
    include_conflicting_changes,
)
from keyload.plans.spec import TableSpec, validate_table_name
from keyload.workspace import run_concurrently, create_small_df

QUARANTINE = "quarantine"
LOADED_PATHS = "loaded_paths"
LOADED_FILES = "loaded_files"
LOG_SCHEMAS = {
    QUARANTINE: "file_id bigint, line_no bigint, reason string, column_name string, line string, path string",
    LOADED_PATHS: "path string",
    LOADED_FILES: "file_id bigint, path string, n_lines bigint, n_blank bigint, n_rejected bigint, n_valid bigint",
}
ROWS = "rows"
HISTORY = "history"
PENDING = "changes"
# Below this size, shuffling the whole table is cheaper than finding the rows that a load affects.
LARGE_TABLE_BYTES = 32 << 20

# Logs: rows to append, by log name. Marks: progress markers saved with a commit, such as a stream's last batch ID.
Logs = Mapping[str, DataFrame]
Marks = Mapping[str, int]


@dataclass(frozen=True)
class Version:
    """Metadata for one version of a table.

    Attributes:
        token_sorted: whether rewrites sort files by token; ``is_sorted`` is whether all rows are currently sorted.
        number: consecutive version number, starting at 1; 0 before the first write.
        rewritten_in: the last version that rewrote the rows. All later versions only appended changes.
        folders: for each dataset, the folders added by an append, or all of its folders after a rewrite. Paths are
            relative to the table folder, except for those registered by :meth:`Table.adopt`.
        kinds: the change kinds present in the pending changes and the history.
        counts: counts of the pending changes, if every append supplied them.
    """

    spec: TableSpec
    token_sorted: bool = False
    is_sorted: bool = False
    number: int = 0
    rewritten_in: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    kinds: list[ChangeKind] = field(default_factory=list)
    marks: dict[str, int] = field(default_factory=dict)
    counts: ChangeCounts | None = None

    @property
    def has_pending(self) -> bool:
        return self.number > self.rewritten_in

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=1)

    @classmethod
    def from_json(cls, text: str) -> Version:
        state = json.loads(text)
        state["spec"] = TableSpec(**state["spec"])
        state["kinds"] = [
            ChangeKind(action, tuple(columns)) for action, columns in state["kinds"]
        ]
        state["counts"] = (
            ChangeCounts(**state["counts"]) if state.get("counts") else None
        )
        return cls(**state)


class Table:
    """A snapshot of a keyed table. Write methods return the next version and leave this one readable."""

    def __init__(self, spark: SparkSession, folder: str, version: Version):
        self.spark = spark
        self.folder = folder
        self.version = version
        self._fs = FileSystem(spark, folder)
        self._newest_seen = version.number

    @classmethod
    def define(
        cls, spark: SparkSession, root: str, spec: TableSpec, token_sorted: bool = False
    ) -> Table:
        """Return the table for ``spec`` under ``root``. A new table is not created on disk until its first write.

        With ``token_sorted``, this and all later rewrites produce sorted files with disjoint token ranges.
        """
        table = cls(spark, _table_folder(root, spec.name), Version(spec)).latest()
        if table.spec != spec or list(table.spec.columns) != list(spec.columns):
            raise LoadRefused(
                f"{table.folder} holds a table with other columns or keys: {table.spec}"
            )
        if not token_sorted:
            return table
        validate_partition_key(spec.types(spec.partition_key))
        return cls(spark, table.folder, replace(table.version, token_sorted=True))

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, name: str, number: int | None = None
    ) -> Table:
        """The existing table ``keyspace.table`` under ``root``, as it is now or as it was at version ``number``."""
        folder = _table_folder(root, name)
        fs = FileSystem(spark, folder)
        version = _read_version(
            fs,
            folder,
            _find_latest_version_number(fs, folder, 0) if number is None else number,
        )
        if version is None:
            raise LoadRefused(
                f"there is no table in {folder}"
                + ("" if number is None else f" with version {number}")
            )
        return cls(spark, folder, version)

    @classmethod
    def adopt(
        cls,
        spark: SparkSession,
        root: str,
        spec: TableSpec,
        parquet_path: str,
        token_sorted: bool = False,
    ) -> Table:
        """Create a table from existing Parquet files with one row per key, without copying or modifying them."""
        table = cls.define(spark, root, spec, token_sorted)
        if table.version.number:
            raise LoadRefused(f"{table.folder} already holds a table")
        source_fs = FileSystem(spark, parquet_path)
        if not source_fs.exists(parquet_path):
            raise LoadRefused(f"file not found: {parquet_path}")
        return table._commit(
            replace(
                table.version,
                rewritten_in=1,
                folders={ROWS: [source_fs.qualified(parquet_path)]},
            ),
            {},
        )

    @property
    def spec(self) -> TableSpec:
        return self.version.spec

    def latest(self) -> Table:
        """Return the latest committed version of this table, including commits by other writers."""
        self._newest_seen = _find_latest_version_number(
            self._fs, self.folder, self._newest_seen
        )
        return Table(
            self.spark,
            self.folder,
            _read_version(self._fs, self.folder, self._newest_seen) or self.version,
        )

    def read(self) -> DataFrame:
        """Return the current rows, one per key."""
        rows = self._current_rows()
        return create_small_df(self.spark, [], self.spec.ddl) if rows is None else rows

    def read_with_token(self, name: str = "token") -> DataFrame:
        """Return the rows with a token column. On sorted files, token filters skip files outside the range."""
        if self.version.is_sorted:
            return self._scan(
                ROWS, f"{self.spec.ddl}, {TOKEN_COLUMN} bigint"
            ).withColumnRenamed(TOKEN_COLUMN, name)
        return with_token(self.read(), self.spec.partition_key, name)

    def read_with_history(self) -> DataFrame:
        """Return each row with the ``_position`` of its last appended write and its count of appended ``_writes``."""
        return resolve_row_histories(
            build_row_histories(self._settled_rows(), self._appended_changes())
        )

    def quarantine(self) -> DataFrame:
        """Return the input lines rejected by loads into this table."""
        return self.log(QUARANTINE)

    def log(self, name: str) -> DataFrame:
        return self._scan(name, LOG_SCHEMAS[name])

    def write(self, rows: DataFrame, widest: int | None = None) -> Table:
        """Overwrite the table with ``rows``, one per key. ``widest`` is the maximum rows per partition, if known."""
        rows = rows.selectExpr(
            *(
                f"CAST(`{name}` AS {data_type}) AS `{name}`"
                for name, data_type in self.spec.columns.items()
            )
        )
        return self._replace_rows(
            sort_by_token(rows, self.spec, widest=widest)
            if self.version.token_sorted
            else rows
        )

    def merge(
        self, changes: ChangeSet, logs: Logs | None = None, marks: Marks | None = None
    ) -> Table:
        """Merge ``changes`` and rewrite the table. They are ordered after all existing data and before later writes."""
        return self._replace_rows(
            self._rewritten(self._current_rows(), changes), logs, marks
        )

    def append(
        self, changes: ChangeSet, logs: Logs | None = None, marks: Marks | None = None
    ) -> Table:
        """Append ``changes`` without rewriting the table. The cost depends only on the size of the changes.

        Appended changes apply in input order, not arrival order. They are merged on read until :meth:`compact`.
        """
        kinds = sorted({*self.version.kinds, *changes.kinds})
        previous_counts = (
            self.version.counts if self.version.has_pending else ChangeCounts()
        )
        counts = (
            previous_counts + changes.counts
            if previous_counts and changes.counts
            else None
        )
        version = replace(
            self.version, folders={}, kinds=kinds, counts=counts, is_sorted=False
        )
        return self._commit(version, {PENDING: changes.rows, **(logs or {})}, marks)

    def compact(self) -> Table:
        """Merge the pending changes into the base rows, so that reads are a plain scan again.

        The last write and delete of each key are retained with their positions as the table's history,
        so a late-arriving file cannot override changes that follow it in input order.
        """
        if not self.version.has_pending:
            return self
        rows = self._rewritten(self._settled_rows(), self._pending_changes())
        return self._replace_rows(
            rows, {HISTORY: compact_changes(self._appended_changes())}
        )

    @cached_property
    def _folders(self) -> dict[str, list[str]]:
        version_numbers = range(max(self.version.rewritten_in, 1), self.version.number)
        folders = {}
        for version in [
            *(
                _read_version(self._fs, self.folder, number)
                for number in version_numbers
            ),
            self.version,
        ]:
            for dataset, added_folders in version.folders.items():
                folders.setdefault(dataset, []).extend(added_folders)
        return folders

    def _paths(self, dataset: str) -> Sequence[str]:
        return [
            name if ":" in name else posixpath.join(self.folder, name)
            for name in self._folders.get(dataset, [])
        ]

    def _scan(self, dataset: str, ddl: str) -> DataFrame:
        paths = self._paths(dataset)
        return (
            self.spark.read.schema(ddl).parquet(*paths)
            if paths
            else create_small_df(self.spark, [], ddl)
        )

    def _settled_rows(self) -> DataFrame | None:
        return self._scan(ROWS, self.spec.ddl) if ROWS in self._folders else None

    def _changes(self, dataset: str) -> ChangeSet:
        return ChangeSet(
            self.spec,
            self._scan(dataset, build_changes_ddl(self.spec)),
            frozenset(self.version.kinds),
        )

    def _appended_changes(self) -> ChangeSet:
        pending = self._changes(PENDING)
        return replace(pending, rows=pending.rows.union(self._changes(HISTORY).rows))

    def _pending_changes(self) -> ChangeSet:
        pending = replace(self._changes(PENDING), counts=self.version.counts)
        return (
            include_conflicting_changes(pending, self._changes(HISTORY).rows)
            if HISTORY in self._folders
            else pending
        )

    def _current_rows(self) -> DataFrame | None:
        base_df = self._settled_rows()
        return (
            self._applied(base_df, self._pending_changes())
            if self.version.has_pending
            else base_df
        )

    def _applied(self, base_df: DataFrame | None, changes: ChangeSet) -> DataFrame:
        is_large = (
            sum(FileSystem(self.spark, path).size(path) for path in self._paths(ROWS))
            > LARGE_TABLE_BYTES
        )
        return (
            apply_to_named_rows if base_df is not None and is_large else apply_changes
        )(base_df, changes)

    def _rewritten(self, base_df: DataFrame | None, changes: ChangeSet) -> DataFrame:
        rows = self._applied(base_df, changes)
        if not self.version.token_sorted:
            return rows
        # Estimate sizes from the merge inputs to avoid running the merge twice.
        keys_df = changes.rows.select(*self.spec.partition_key)
        sizing_df = (
            keys_df
            if base_df is None
            else keys_df.union(base_df.select(*keys_df.columns))
        )
        n_rows = None
        if changes.counts:
            n_rows = changes.counts.n_changes + (
                0 if base_df is None else base_df.count()
            )
        return sort_by_token(rows, self.spec, sizing_df, n_rows=n_rows)

    def _replace_rows(
        self,
        rows: DataFrame,
        extra_outputs: Logs | None = None,
        marks: Marks | None = None,
    ) -> Table:
        outputs = {ROWS: rows, **(extra_outputs or {})}
        version = replace(
            self.version,
            is_sorted=self.version.token_sorted,
            rewritten_in=self.version.number + 1,
            folders={
                dataset: folders
                for dataset, folders in self._folders.items()
                if dataset in LOG_SCHEMAS
            },
            kinds=self.version.kinds if HISTORY in outputs else [],
            counts=None,
        )
        return self._commit(version, outputs, marks)

    def _commit(
        self,
        version: Version,
        outputs: Mapping[str, DataFrame],
        marks: Marks | None = None,
    ) -> Table:
        """Write ``outputs`` to a new folder, register them in ``version``, and publish it as the next version."""
        number = self.version.number + 1
        outputs = {
            name: rows.hint("rebalance") if name in LOG_SCHEMAS else rows
            for name, rows in outputs.items()
        }
        with self._fs.new_folder(self.folder, f"v{number}") as path:
            run_concurrently(
                self.spark,
                [
                    partial(_write_parquet, rows, f"{path}/{name}")
                    for name, rows in outputs.items()
                ],
            )
            updated_folders = {
                name: [
                    *version.folders.get(name, []),
                    f"{posixpath.basename(path)}/{name}",
                ]
                for name in outputs
            }
            marks = version.marks | (marks or {})
            version = replace(
                version,
                number=number,
                folders=version.folders | updated_folders,
                marks=marks,
            )
            self._fs.write_text(f"{path}/_version.json", version.to_json())
        try:
            self._fs.move(f"{path}/_version.json", _version_path(self.folder, number))
        except FileExistsError:
            raise ConcurrentCommit(
                f"version {number} of {self.folder} was written by someone else"
            ) from None
        return Table(self.spark, self.folder, version)


def _write_parquet(rows: DataFrame, folder: str) -> None:
    # Force one file per task regardless of session config, so that a partition is never split across files.
    rows.write.option("maxRecordsPerFile", 0).parquet(folder)


def _table_folder(root: str, name: str) -> str:
    validate_table_name(name)
    return posixpath.join(root, *name.split("."))


def _version_path(folder: str, number: int) -> str:
    return f"{folder}/_versions/{number:010d}.json"


def _find_latest_version_number(fs: FileSystem, folder: str, known_version: int) -> int:
    """Run an exponential search from ``known_version``, avoiding a directory listing that grows with every commit."""

    def is_missing(number: int) -> bool:
        return not fs.exists(_version_path(folder, number))

    step = 1
    while not is_missing(known_version + step):
        known_version = known_version + step
        step = 2 * step
    return known_version + bisect_left(
        range(known_version + 1, known_version + step), True, key=is_missing
    )


def _read_version(fs: FileSystem, folder: str, number: int) -> Version | None:
    path = _version_path(folder, number)
    return Version.from_json(fs.read_text(path)) if fs.exists(path) else None
