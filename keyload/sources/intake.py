"""Read and cache a job's input once so that multiple outputs can reuse it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keyload.operators.records import (
    IS_REJECTED,
    IS_VALID,
    line_count_aggregates,
    get_rejected_lines,
    get_valid_records,
)
from keyload.sources.numbering import number_lines


@dataclass(frozen=True)
class LineCounts:
    """Input metrics for a load.

    Blank, rejected and valid lines sum to ``n_lines``; ``n_bytes`` includes line terminators.
    """

    n_lines: int
    n_blank: int
    n_rejected: int
    n_valid: int
    n_bytes: int


@dataclass(frozen=True)
class IngestedLines:
    """Validated, numbered lines that are cached for reuse without rereading the input.

    ``n_matching`` counts the valid lines that satisfy the ``matching`` predicate passed to :func:`take_in`, and
    ``cache`` is the underlying persisted DataFrame.
    """

    checked: DataFrame
    counts: LineCounts
    n_matching: int
    last_file_id: int | None
    cache: DataFrame

    @property
    def records(self) -> DataFrame:
        return get_valid_records(self.checked)

    @property
    def rejects(self) -> DataFrame:
        return get_rejected_lines(self.checked, "path")

    def release(self) -> None:
        """Unpersist the lines to free disk space before the ``with`` block exits. Later actions reread the input."""
        self.cache.unpersist()


@contextmanager
def take_in(
    checked: DataFrame, first_file_id: int = 1, matching: str = "false"
) -> Iterator[IngestedLines]:
    """Read and count validated lines in one pass, and cache them for the duration of the ``with`` block.

    Lines from plain files are assigned a ``file_id`` and ``line_no``; files without an explicit ID are numbered from
    ``first_file_id``. Raw text is retained only for rejected lines. The same pass computes ``n_matching``, the
    number of valid lines that satisfy the SQL predicate ``matching``.
    """
    select_exprs = [
        "* EXCEPT (line)",
        f"if({IS_REJECTED}, line, NULL) AS line",
        "octet_length(line) + 1 AS n_bytes",
    ]
    aggregates = {
        **line_count_aggregates(),
        "n_bytes": expr("coalesce(sum(n_bytes), 0)"),
    }
    n_matching = expr(f"count_if({IS_VALID} AND ({matching}))")
    with number_lines(
        checked.selectExpr(*select_exprs),
        first_file_id,
        {**aggregates, "n_matching": n_matching},
    ) as numbered:
        counts = LineCounts(**{name: numbered.totals[name] for name in aggregates})
        yield IngestedLines(
            numbered.lines,
            counts,
            numbered.totals["n_matching"],
            numbered.last_file_id,
            numbered.scanned,
        )
