"""Run a batch of load requests, each into its own target table."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from keyload.errors import LoadRefused
from keyload.operators.changes import ChangeSet, build_inserts_by_field_index
from keyload.operators.profile import summarize_columns
from keyload.operators.records import IS_REJECTED, IS_VALID, get_rejected_lines
from keyload.plans.catalog import Catalog
from keyload.sources.requests import (
    IS_RUNNABLE,
    validate_request_lines,
    validate_requests,
    deduplicate_requests,
)
from keyload.table import QUARANTINE, Table
from keyload.workspace import (
    cached,
    run_concurrently,
    save,
    create_small_df,
    staging_folder,
)

OUTCOME_SCHEMA = "file_id bigint, verdict string, n_valid bigint, n_rejected bigint"
TOTALS_SCHEMA = "target_table string, column_name string, n_rows bigint, n_filled bigint, n_distinct bigint, abs_sum double"


@dataclass(frozen=True)
class RequestBatch:
    """A batch of ``requests``, each with a validation ``verdict``, and the validated ``lines`` of the runnable ones."""

    catalog: Catalog
    requests: DataFrame
    lines: DataFrame

    @property
    def refused(self) -> DataFrame:
        return self.requests.filter(f"NOT {IS_RUNNABLE}").select(
            "file_id", "file_path", "verdict"
        )

    @property
    def rejects(self) -> DataFrame:
        return get_rejected_lines(self.lines, "file_path AS path")

    @property
    def outcomes(self) -> DataFrame:
        """The verdict of each request, with its valid and rejected line counts if it is runnable."""
        predicates = {"n_valid": IS_VALID, "n_rejected": IS_REJECTED}
        counts_df = self.lines.groupBy("file_id").agg(
            *(expr(f"count_if({predicates[name]}) {name}") for name in predicates)
        )
        count_exprs = [
            f"if({IS_RUNNABLE}, coalesce({name}, 0), NULL) AS {name}"
            for name in predicates
        ]
        return self.requests.join(counts_df, "file_id", "left").selectExpr(
            "file_id", "verdict", *count_exprs
        )

    def targets(self) -> list[str]:
        """Return the names of the catalog tables that have at least one runnable request."""
        targets_df = self.requests.filter(IS_RUNNABLE).select("target_table").distinct()
        return sorted(row.target_table for row in targets_df.collect())

    def changes(self, target: str) -> ChangeSet:
        """Return the changes for ``target``. Records with an empty partition key string have no token and are skipped."""
        spec = self.catalog.spec(target)
        changes = build_inserts_by_field_index(
            self.lines.filter(IS_VALID).filter(col("target_table") == target), spec
        )
        non_empty_checks = [
            f"`{name}` != ''"
            for name in spec.partition_key
            if spec.columns[name] == "string"
        ]
        return replace(
            changes, rows=changes.rows.filter(" AND ".join(["true", *non_empty_checks]))
        )


@contextmanager
def open_requests(requests: DataFrame, catalog: Catalog) -> Iterator[RequestBatch]:
    """Validate requests (one row each) and their lines once, for reuse by every target written in the ``with`` block."""
    # Sort by target so that each target's job can skip the cached blocks of other targets.
    sorted_df = validate_requests(requests, catalog).sortWithinPartitions(
        "target_table"
    )
    with staging_folder(requests.sparkSession) as staging_dir:
        validated_df = save(sorted_df, f"{staging_dir}/requests")
        lines_df = validate_request_lines(
            validated_df.filter(IS_RUNNABLE).drop("verdict")
        ).drop("bound_columns", "bound_types")
        with cached(lines_df):
            yield RequestBatch(catalog, validated_df, lines_df)


@dataclass(frozen=True)
class RequestResults:
    """The written ``tables`` keyed by target, the ``refused`` requests, and the ``rejects`` from requests that ran."""

    catalog: Catalog
    tables: Mapping[str, Table]
    refused: DataFrame
    rejects: DataFrame

    def control_totals(self) -> DataFrame:
        """Return control totals for every column of the written tables, for reconciliation with the source."""
        totals_dfs = [create_small_df(self.refused.sparkSession, [], TOTALS_SCHEMA)]
        for target, table in self.tables.items():
            summary_df = summarize_columns(
                table.read(), self.catalog.column_names(target)
            )
            totals_dfs.append(
                summary_df.withColumn("target_table", lit(target)).select(
                    *totals_dfs[0].columns
                )
            )
        return reduce(DataFrame.union, totals_dfs)


def run_requests(
    requests: DataFrame, catalog: Catalog, root_dir: str, report_dir: str
) -> RequestResults:
    """Deduplicate the requests and load the runnable ones into the catalog's tables under ``root_dir``.

    Refused requests and rejected lines are written to a new ``report_dir``. Each table commits independently.
    The load is idempotent: rerunning all requests after an interruption produces the same tables.
    """
    spark = requests.sparkSession
    with open_requests(deduplicate_requests(requests), catalog) as batch:

        def merge_target(target: str) -> tuple[str, Table]:
            return target, Table.define(spark, root_dir, catalog.spec(target)).merge(
                batch.changes(target)
            )

        write_tasks = [
            partial(save, batch.refused, f"{report_dir}/refused"),
            partial(save, batch.rejects, f"{report_dir}/{QUARANTINE}"),
            *(partial(merge_target, target) for target in batch.targets()),
        ]
        refused_df, rejects_df, *tables = run_concurrently(spark, write_tasks)
    return RequestResults(catalog, dict(tables), refused_df, rejects_df)


def merge_requests(requests: DataFrame, catalog: Catalog, table: Table) -> Table:
    """Merge the requests that target an existing ``table`` into it.

    Each request sets only its bound columns, so a row may combine values from several requests.
    """
    spec = catalog.spec(table.spec.name)
    if spec != table.spec:
        raise LoadRefused(
            f"the catalog gives {spec.name} other columns or keys than the table has: {spec}"
        )
    with open_requests(
        deduplicate_requests(requests.filter(col("target_table") == spec.name)), catalog
    ) as batch:
        return table.merge(batch.changes(spec.name), {QUARANTINE: batch.rejects})
