"""Flags records with numeric outliers relative to a table's expected ranges and infers the likely cause."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    exists,
    forall,
    greatest,
    lit,
    nanvl,
    percentile_approx,
    size,
    struct,
    when,
)

from keyload.filesystem import FileSystem
from keyload.functions.convert import FLOATING_TYPES, is_finite
from keyload.workspace import add_column_without_pushdown

# Fraction trimmed from each tail, so that bad rows already in the table do not widen the expected range.
TAIL_FRACTION = 0.01
# A record is flagged when a value is more than this many range widths outside the expected range. This tolerates
# drift over a simulation run; unit mismatches and swapped fields cause much larger deviations.
MAX_DISTANCE = 3.0
# A corrected value counts as an inlier within this many range widths.
MAX_INLIER_DISTANCE = 1.0
UNIT_FACTORS = (1e-6, 1e-3, 1e-2, 1e2, 1e3, 1e6)


class ExpectedRange(NamedTuple):
    """The range containing nearly all of a column's values, and the ``width`` used to normalize distances from it."""

    low: float
    high: float
    width: float

    @classmethod
    def between(cls, bounds: Sequence[float] | None) -> ExpectedRange:
        """Build a range from ``bounds``, or an unbounded range that accepts any finite value if they are None.

        A constant column uses its magnitude, with a minimum of 1, as the width.
        """
        if bounds is None:
            return cls(-math.inf, math.inf, 1.0)
        low, high = bounds
        return cls(low, high, high - low or max(abs(low), 1.0))


@dataclass(frozen=True)
class PlausibilityModel:
    """The expected lower and upper bounds of each numeric column, or None for a column with no finite values."""

    ends: Mapping[str, Sequence[float] | None]

    @classmethod
    def learn(cls, stored_df: DataFrame, columns: Sequence[str]) -> PlausibilityModel:
        def estimate_bounds(name: str) -> Column:
            number = col(name).cast("double")
            return percentile_approx(
                when(is_finite(number), number), [TAIL_FRACTION, 1 - TAIL_FRACTION]
            ).alias(name)

        return cls(stored_df.agg(*map(estimate_bounds, columns)).first().asDict())

    def save(self, spark: SparkSession, path: str) -> None:
        FileSystem(spark, path).write_text(path, json.dumps(self.ends, indent=1))

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PlausibilityModel:
        return cls(json.loads(FileSystem(spark, path).read_text(path)))

    def flag(
        self, records_df: DataFrame, max_distance: float = MAX_DISTANCE
    ) -> DataFrame:
        """Return outlier records with their ``suspect_columns``, maximum ``distance`` and ``likely_cause``.

        The cause is the first that applies: ``not_finite`` for NaN or infinity; ``misplaced_fields`` if there are
        several outliers and each fits another column's range; ``other_units`` if a single power of ten brings them
        all into range; otherwise ``out_of_range``.
        """
        ranges = {
            name: ExpectedRange.between(bounds) for name, bounds in self.ends.items()
        }
        dtypes = dict(records_df.dtypes)
        distances = [
            _distance_from_range(col(name), *map(lit, expected_range))
            for name, expected_range in ranges.items()
        ]
        scored_df = add_column_without_pushdown(
            records_df, "distance", nanvl(greatest(lit(0.0), *distances), lit(math.inf))
        )
        cells = array(
            *(
                _cell(name, expected_range, dtypes[name] in FLOATING_TYPES)
                for name, expected_range in ranges.items()
            )
        )
        flagged_df = scored_df.filter(col("distance") > max_distance).withColumn(
            "_cells", cells
        )
        outliers = F.filter(
            "_cells", lambda cell: ~_is_within_range(cell["value"], cell, max_distance)
        )
        return flagged_df.withColumn("_suspects", outliers).select(
            *records_df.columns,
            col("_suspects.name").alias("suspect_columns"),
            "distance",
            _infer_outlier_cause(col("_suspects"), col("_cells")).alias("likely_cause"),
        )


def _infer_outlier_cause(outliers: Column, cells: Column) -> Column:
    def fits_another_column(outlier: Column) -> Column:
        return exists(cells, lambda cell: _is_within_range(outlier["value"], cell))

    def all_fit_after_rescaling(factor: Column) -> Column:
        return forall(
            outliers,
            lambda cell: cell["has_unit"]
            & _is_within_range(cell["value"] / factor, cell),
        )

    return (
        when(exists(outliers, lambda cell: ~is_finite(cell["value"])), "not_finite")
        .when(
            (size(outliers) > 1) & forall(outliers, fits_another_column),
            "misplaced_fields",
        )
        .when(exists(lit(list(UNIT_FACTORS)), all_fit_after_rescaling), "other_units")
        .otherwise("out_of_range")
    )


def _cell(name: str, expected_range: ExpectedRange, has_unit: bool) -> Column:
    metadata = {"name": name, "has_unit": has_unit, **expected_range._asdict()}
    return struct(
        col(name).cast("double").alias("value"),
        *(lit(metadata[key]).alias(key) for key in metadata),
    )


def _is_within_range(
    value: Column, cell: Column, max_distance: float = MAX_INLIER_DISTANCE
) -> Column:
    return (
        _distance_from_range(value, cell["low"], cell["high"], cell["width"])
        <= max_distance
    )


def _distance_from_range(
    value: Column, low: Column, high: Column, width: Column
) -> Column:
    """Return how far a value lies outside a range, in widths. NaN propagates and exceeds any threshold in Spark."""
    return greatest(low - value, value - high) / width
