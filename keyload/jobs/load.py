"""Load delimited files into keyed tables."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set

from keyload.errors import LoadRefused
from keyload.functions.split import COLLAPSE, POSITIONAL
from keyload.operators.changes import (
    ChangeCounts,
    ChangeSet,
    ChangeKind,
    validate_change_lines,
    is_range_delete_sql,
    get_change_kinds,
)
from keyload.operators.records import raise_on_first_reject, line_count_aggregates
from keyload.operators.skew import with_prefix_sum
from keyload.plans.binding import Action, Binding
from keyload.plans.spec import TableSpec
from keyload.sources.intake import IngestedLines, LineCounts, take_in
from keyload.sources.text import (
    Files,
    Source,
    validate_bundles,
    input_order_key,
    read_source_lines,
    list_files,
    escape_glob_path,
    to_path_list,
    extract_file_id,
)
from keyload.table import (
    LOADED_FILES,
    LOADED_PATHS,
    LOG_SCHEMAS,
    QUARANTINE,
    Logs,
    Marks,
    Table,
)
from keyload.workspace import materialize, create_small_df

log = logging.getLogger(__name__)

Sources = Sequence[tuple[Source, Binding]]

# Generated file ids start above this value times the table version, to avoid colliding with explicit ids.
FILE_IDS_PER_VERSION = 10**9
LAST_FILE_ID_KEY = "last_file_id"


@dataclass(frozen=True)
class ValidatedSources:
    """The validated ``lines`` from all sources of a load, and the change ``kinds`` among their records.

    Instances from :func:`read_sources` have already been read and hold the result in ``intake``.
    """

    lines: DataFrame
    kinds: frozenset[ChangeKind]
    intake: IngestedLines | None = None

    def taken_in(self, table: Table) -> AbstractContextManager[IngestedLines]:
        """Return a context manager with the ingested lines for the next load of ``table``, reusing ``intake`` if set."""
        if self.intake:
            return nullcontext(self.intake)
        return take_in(
            self.lines,
            first_file_id(table),
            matching=is_range_delete_sql(table.spec, self.kinds),
        )


@dataclass(frozen=True)
class LoadResult:
    """The updated table, input line counts and elapsed time of a load."""

    table: Table
    counts: LineCounts
    seconds: float


def bulk_write(
    spark: SparkSession,
    files: Source,
    columns: Sequence[str],
    spec: TableSpec,
    root_dir: str,
    sep: str = ",",
    reader: str = POSITIONAL,
    *,
    strict: bool = False,
    **options,
) -> LoadResult:
    """Write the input as sorted table files with disjoint token ranges under ``<root_dir>/<keyspace>/<table>``.

    The directory is created if it does not exist. If it already contains the table, the input is merged into it.

    Args:
        files: file paths, directory paths or glob patterns, or a line table.
        columns: the target column for each field.
        strict: fail on the first invalid line instead of writing invalid lines to the table's quarantine.
        options: the ``constants``, ``converters`` and ``ignore_extra_fields`` passed to :class:`Binding`.
    """
    binding = Binding(spec, columns, sep, reader, **options)
    return load(
        Table.define(spark, root_dir, spec, token_sorted=True),
        [(files, binding)],
        strict=strict,
    )


def load_table(
    files: Source,
    table: Table,
    columns: Sequence[str],
    sep: str = ",",
    reader: str = COLLAPSE,
    *,
    strict: bool = False,
    rewrite: bool = True,
    **options,
) -> LoadResult:
    """Load files into an existing table, using its schema for types. Unbound columns keep their existing values.

    See :func:`bulk_write` and :func:`load` for the arguments.
    """
    return load(
        table,
        [(files, Binding(table.spec, columns, sep, reader, **options))],
        strict=strict,
        rewrite=rewrite,
    )


def update_by_key(
    files: Source, table: Table, columns: Sequence[str], sep: str = ",", **options
) -> LoadResult:
    """Upsert ``columns`` from lines containing their values followed by the key. Unmatched keys are inserted."""
    return load_table(
        files, table, [*columns, *table.spec.key], sep, action=Action.UPDATE, **options
    )


def delete_by_key(
    files: Source, table: Table, columns: Sequence[str], sep: str = ",", **options
) -> LoadResult:
    """Delete rows matching the key ``columns`` in each line. A partition key alone deletes the whole partition."""
    return load_table(files, table, columns, sep, action=Action.DELETE, **options)


def load(
    table: Table,
    sources: Sources | ValidatedSources,
    *,
    strict: bool = False,
    rewrite: bool = True,
) -> LoadResult:
    """Apply any mix of insert, update and delete files to a table in input order, as a single commit.

    Args:
        sources: ``(files, binding)`` pairs, where the binding defines how to parse the files, or the result of
            :func:`read_sources`. A file must not be listed more than once.
        strict: fail on the first invalid line instead of writing invalid lines to the table's quarantine.
        rewrite: rewrite the table immediately. Otherwise the changes stay pending (see :meth:`Table.append`), which
            is better suited to many small loads into a large table.
    """
    validated_sources = (
        sources
        if isinstance(sources, ValidatedSources)
        else validate_sources(table, sources)
    )
    return load_validated(table, validated_sources, strict=strict, rewrite=rewrite)


@contextmanager
def read_sources(table: Table, sources: Sources) -> Iterator[ValidatedSources]:
    """Read ``sources`` once for a ``with`` block that loads them into ``table`` and then rolls back some files."""
    validated_sources = validate_sources(table, sources)
    with validated_sources.taken_in(table) as intake:
        yield replace(validated_sources, intake=intake)


def validate_sources(table: Table, sources: Sources) -> ValidatedSources:
    """Build a lazy plan that validates batch or streaming ``sources`` and converts them to changes to ``table``."""
    if not sources:
        raise LoadRefused("a load needs at least one source")
    validated_dfs = [
        validate_change_lines(
            read_source_lines(table.spark, files), binding.for_table(table.spec)
        )
        for files, binding in sources
    ]
    if len({tuple(df.columns) for df in validated_dfs}) > 1:
        raise LoadRefused(
            "the sources of one load are either all plain files, or all bundles and line tables"
        )
    if (
        len(
            path_lists := [
                to_path_list(files)
                for files, _ in sources
                if not isinstance(files, DataFrame)
            ]
        )
        > 1
    ):
        validate_bundles(table.spark, [path for paths in path_lists for path in paths])
    return ValidatedSources(
        reduce(DataFrame.union, validated_dfs),
        get_change_kinds(binding for _, binding in sources),
    )


def load_validated(
    table: Table,
    sources: ValidatedSources,
    *,
    strict: bool = False,
    rewrite: bool = True,
    further_logs: Callable[[IngestedLines], Logs] | None = None,
    marks: Marks | None = None,
) -> LoadResult:
    """Run :func:`load` on already validated sources, writing any ``further_logs`` and ``marks`` in the same commit."""
    start_time = time.monotonic()
    with sources.taken_in(table) as intake:
        logs = dict(further_logs(intake)) if further_logs else {}
        if intake.counts.n_rejected:
            if strict:
                raise_on_first_reject(intake.rejects)
            logs[QUARANTINE] = intake.rejects
        commit = table.merge if rewrite else table.append
        marks = build_file_id_watermark(table, intake) | (marks or {})
        counts = ChangeCounts(intake.counts.n_valid, n_range_deletes=intake.n_matching)
        table = commit(
            ChangeSet(table.spec, intake.records, sources.kinds, counts=counts),
            logs,
            marks,
        )
    result = LoadResult(table, intake.counts, time.monotonic() - start_time)
    log.info(
        "%s version %d: %s in %.2f s",
        table.spec.name,
        table.version.number,
        result.counts,
        result.seconds,
    )
    return result


def load_in_steps(
    files: Files, table: Table, binding: Binding, files_per_step: int
) -> Iterator[LoadResult]:
    """Load files in checkpointed steps, yielding after each, so that an interruption loses only the current step.

    Each step commits its rows atomically with its paths and per-file line counts, which go to the table's
    ``loaded_paths`` and ``loaded_files`` logs. A bundle counts as one file, as do all parts with the same explicit
    file id. Rerunning with the same arguments skips files that are already loaded. The changes stay pending until
    :meth:`Table.compact`.
    """
    if files_per_step < 1:
        raise LoadRefused("a step loads at least one file")
    validate_bundles(table.spark, to_path_list(files))
    table = table.latest()
    pending_files_df = list_files(table.spark, files).join(
        table.log(LOADED_PATHS), "path", "left_anti"
    )
    file_groups_df = pending_files_df.groupBy(
        coalesce("bundle", extract_file_id().cast("string"), "path")
    ).agg(F.min(input_order_key()).alias("order"), collect_set("path").alias("paths"))
    ranked_df, n_groups = with_prefix_sum(
        file_groups_df.selectExpr("order", "paths", "1 AS one"),
        ["order"],
        "one",
        "rank",
    )
    steps_df = materialize(
        ranked_df.selectExpr(
            f"rank DIV {files_per_step} AS step", "explode(paths) AS path"
        )
    )
    for step_index in range(math.ceil(n_groups / files_per_step)):
        uris = [
            row.path for row in steps_df.filter(col("step") == step_index).collect()
        ]
        step_sources = validate_sources(
            table, [([escape_glob_path(uri) for uri in uris], binding)]
        )
        result = load_validated(
            table,
            step_sources,
            rewrite=False,
            further_logs=partial(_build_progress_logs, uris),
        )
        table = result.table
        yield result


def _build_progress_logs(uris: Sequence[str], intake: IngestedLines) -> Logs:
    return {
        LOADED_PATHS: create_small_df(
            intake.checked.sparkSession,
            [(uri,) for uri in uris],
            LOG_SCHEMAS[LOADED_PATHS],
        ),
        LOADED_FILES: intake.checked.groupBy("file_id", "path").agg(
            *line_count_aggregates().values()
        ),
    }


def first_file_id(table: Table) -> int:
    """Return the id for the first plain file of the table's next load, greater than every id loaded so far."""
    return (
        max(
            table.version.number * FILE_IDS_PER_VERSION,
            table.version.marks.get(LAST_FILE_ID_KEY, 0),
        )
        + 1
    )


def build_file_id_watermark(table: Table, intake: IngestedLines) -> dict[str, int]:
    """Return the file id high watermark that a load commits for use by :func:`first_file_id`."""
    return {
        LAST_FILE_ID_KEY: max(
            table.version.marks.get(LAST_FILE_ID_KEY, 0), intake.last_file_id or 0
        )
    }
