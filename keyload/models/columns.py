"""Classifies fields as table columns by their value distributions, to detect files with misordered fields."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    element_at,
    expr,
    inline,
    lit,
    struct,
    when,
)

from keyload.functions.convert import (
    INTEGER_PATTERN,
    INTEGER_TYPES,
    is_finite,
    to_double,
)
from keyload.workspace import save, create_small_df

# Each value gets one bucket per feature type: log2 magnitude, finer-grained log2 magnitude, and decimal places.
FEATURE_TYPES = ("size", "fine size", "decimals")
FEATURE_COLUMNS = ("_form", "_aspect", "_level")
STEPS_PER_DOUBLING = 8
MAX_DECIMALS = 10
# Log2 magnitudes are clamped to plus or minus this value, which keeps the model under 5,000 features.
MAX_DOUBLINGS = 64
# Minimum probability of a feature in any column, so that a few outliers cannot dominate the score.
PROBABILITY_FLOOR = 1e-3
# Log-probabilities are stored as fixed-point integers so that their sums do not depend on row order.
WEIGHT_SCALE = 10**6


@dataclass(frozen=True)
class ColumnClassifier:
    """A naive Bayes classifier, stored as one row per feature with its log-probability for each column.

    A feature combines a value's category, such as ``text`` or ``-real``, with its bucket for one feature type.
    """

    weights: DataFrame

    @classmethod
    def learn(cls, stored_df: DataFrame, model_dir: str) -> ColumnClassifier:
        """Train on every value in ``stored_df`` and save the model to the new directory ``model_dir``."""
        columns = stored_df.columns
        cells = [
            _parse_stored_cell(column_no, name, dtype)
            for column_no, (name, dtype) in enumerate(stored_df.dtypes)
        ]
        features_df = _with_features(
            stored_df.select(inline(array(*cells))).filter("is_filled")
        )
        # Collects one row per feature and column, regardless of table size.
        counts = {
            tuple(key): n
            for *key, n in features_df.groupBy(*FEATURE_COLUMNS, "column_no")
            .count()
            .collect()
        }
        n_values = [
            sum(n for key, n in counts.items() if key[-1] == i) / len(FEATURE_TYPES)
            for i in range(len(columns))
        ]

        def compute_weight(feature: tuple, column_no: int) -> int:
            frequency = counts.get((*feature, column_no), 0) / max(
                n_values[column_no], 1
            )
            return round(WEIGHT_SCALE * math.log(frequency + PROBABILITY_FLOOR))

        weights = [
            (*feature, *(compute_weight(feature, i) for i in range(len(columns))))
            for feature in {key[:-1] for key in counts}
        ]
        schema = ", ".join(
            [
                "_form string, _aspect int, _level int",
                *(f"`{name}` bigint" for name in columns),
            ]
        )
        return cls(
            save(
                create_small_df(stored_df.sparkSession, weights, schema).coalesce(1),
                model_dir,
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, model_dir: str) -> ColumnClassifier:
        return cls(spark.read.parquet(model_dir))

    def predict(
        self, cells_df: DataFrame, field_key: Sequence[str], text_col: str
    ) -> DataFrame:
        """Predict the table column of each field, identified by ``field_key``, from its values in ``text_col``.

        Returns one row per field with ``n_values``, ``predicted_column`` and ``confidence``.
        """
        columns = self.weights.columns[len(FEATURE_COLUMNS) :]
        weights_df = broadcast(
            self.weights.select(*FEATURE_COLUMNS, array(*columns).alias("_weights"))
        )
        weighted_df = _with_features(
            cells_df.select(*field_key, *_parse_text_cell(col(text_col)))
        ).join(weights_df, list(FEATURE_COLUMNS), "left")
        sums_sql = ", ".join(
            f"coalesce(sum(_weights[{i}]), 0)" for i in range(len(columns))
        )
        scored_df = weighted_df.groupBy(*field_key).agg(
            expr(f"count(*) div {len(FEATURE_TYPES)} AS n_values"),
            expr(f"array({sums_sql}) AS _scores"),
        )
        # Values in one file are far from independent, so scale the evidence to grow with sqrt(n_values) only.
        odds_sql = f"exp((score - array_max(_scores)) / ({WEIGHT_SCALE * len(FEATURE_TYPES)} * sqrt(n_values)))"
        best_index = expr("int(array_position(_scores, array_max(_scores)))")
        return scored_df.select(
            *field_key,
            "n_values",
            element_at(lit(columns), best_index).alias("predicted_column"),
            expr(
                f"1 / aggregate(_scores, 0D, (total, score) -> total + {odds_sql}) AS confidence"
            ),
        )


def _parse_text_cell(text: Column) -> list[Column]:
    return [
        to_double(text).alias("_number"),
        text.rlike(INTEGER_PATTERN).alias("_is_whole"),
    ]


def _parse_stored_cell(column_no: int, name: str, dtype: str) -> Column:
    """Parse a stored value as :func:`_parse_text_cell` would parse it from a file.

    Integers and doubles skip the cast to string.
    """
    value = col(name)
    if dtype in (*INTEGER_TYPES, "double"):
        parsed_cols = [
            value.cast("double").alias("_number"),
            lit(dtype != "double").alias("_is_whole"),
        ]
    else:
        parsed_cols = _parse_text_cell(value.cast("string"))
    return struct(
        lit(column_no).alias("column_no"),
        value.isNotNull().alias("is_filled"),
        *parsed_cols,
    )


def _with_features(cells_df: DataFrame) -> DataFrame:
    """Explode each cell into one row per feature type. Requires ``_number`` (null for text) and ``_is_whole``."""
    number = col("_number")
    category = (
        when(number.isNull(), "text")
        .when(number == 0, "zero")
        .when(~is_finite(number), "not finite")
        .when(col("_is_whole"), when(number < 0, "-whole").otherwise("+whole"))
        .otherwise(when(number < 0, "-real").otherwise("+real"))
    )
    magnitude_sql = (
        f"greatest(least(log2(abs(_number)), {MAX_DOUBLINGS}), -{MAX_DOUBLINGS})"
    )
    decimal_cases_sql = " ".join(
        f"WHEN rint(_number * 1e{n}) / 1e{n} THEN {n}" for n in range(MAX_DECIMALS)
    )
    categorized_df = cells_df.withColumns(
        {"_form": category, "_size": expr(magnitude_sql)}
    )
    buckets_sql = f"floor(_size), floor(_size * {STEPS_PER_DOUBLING}), CASE _number {decimal_cases_sql} ELSE {MAX_DECIMALS} END"
    return categorized_df.selectExpr(
        "*",
        f"posexplode(CAST(array({buckets_sql}) AS array<int>)) AS (_aspect, _level)",
    )
