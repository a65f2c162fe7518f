"""Wrapping arithmetic on columns of 64-bit words, with SQL and NumPy backends."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from keyload.workspace import add_column_without_pushdown

LOW_32_BITS_MASK = "4294967295L"
# The JVM does not JIT-compile methods over 8,000 bytes, and each step generates up to 300 bytes of code.
STEPS_PER_METHOD = 20


def _to_signed_int32(value: int) -> int:
    return (value + 2**31) % 2**32 - 2**31


class SqlWordOps:
    """64-bit word operations on bigint SQL expressions.

    ANSI mode raises on overflow, so sums and products are computed from 32-bit halves. This references each
    operand several times, so intermediate results are aliased to keep the expression from growing exponentially.
    """

    def __init__(self):
        self._steps: dict[str, str] = {}

    def _named(self, expression: str) -> str:
        alias = f"_word{len(self._steps)}"
        self._steps[alias] = expression
        return alias

    def constant(self, value: int) -> str:
        return f"{value}L"

    def from_bytes(self, values: Sequence[str]) -> list[str]:
        """Pack byte expressions into little-endian words of up to eight bytes each."""
        chunks = [values[start : start + 8] for start in range(0, len(values), 8)]
        return [
            self._named(
                " ^ ".join(
                    f"shiftleft({byte}, {8 * i})" for i, byte in enumerate(chunk)
                )
            )
            for chunk in chunks
        ]

    def xor(self, left: str, right: str) -> str:
        return f"({left} ^ {right})"

    def rotate(self, word: str, bits: int) -> str:
        return self._named(
            f"shiftleft({word}, {bits}) | shiftrightunsigned({word}, {64 - bits})"
        )

    def fold(self, word: str, bits: int) -> str:
        return self._named(f"{word} ^ shiftrightunsigned({word}, {bits})")

    def add(self, left: str, right: str) -> str:
        low = f"({left} & {LOW_32_BITS_MASK}) + ({right} & {LOW_32_BITS_MASK})"
        return self._from_halves(
            f"shiftright({left}, 32) + shiftright({right}, 32)", low
        )

    def multiply(self, word: str, factor: int) -> str:
        # Split the factor into signed halves so that each partial product fits in 63 bits.
        factor_low = _to_signed_int32(factor)
        factor_high = _to_signed_int32((factor - factor_low) >> 32)
        low = f"({word} & {LOW_32_BITS_MASK})"
        high = f"shiftright({word}, 32)"
        cross_terms = f"(({high} * {factor_low}L) & {LOW_32_BITS_MASK}) + (({low} * {factor_high}L) & {LOW_32_BITS_MASK})"
        return self._from_halves(cross_terms, f"{low} * {factor_low}L")

    def _from_halves(self, high: str, low: str) -> str:
        return self._named(
            f"shiftleft({high} + shiftright({low}, 32), 32) | (({low}) & {LOW_32_BITS_MASK})"
        )

    def add_result(
        self, df: DataFrame, expression: str, output_column: str
    ) -> DataFrame:
        """Evaluate the intermediate steps on ``df`` and add ``expression`` as ``output_column``."""
        steps = [*self._steps.items(), (output_column, expression)]
        for start in range(0, len(steps), STEPS_PER_METHOD):
            *leading_steps, (last_alias, last_step) = steps[
                start : start + STEPS_PER_METHOD
            ]
            df = df.selectExpr(
                "*", *(f"{step} AS {alias}" for alias, step in leading_steps)
            )
            df = add_column_without_pushdown(df, last_alias, expr(last_step))
        return df.drop(*self._steps)


class NumpyWordOps:
    """64-bit word operations on ``uint64`` arrays, which wrap on overflow natively."""

    constant = staticmethod(np.uint64)
    xor = staticmethod(np.bitwise_xor)
    add = staticmethod(np.add)

    def from_bytes(self, values: np.ndarray) -> np.ndarray:
        """Pack a matrix with one 16-byte row per key into little-endian words."""
        shifted = values.astype(np.uint64).reshape(-1, 2, 8) << np.arange(
            0, 64, 8, dtype=np.uint64
        )
        return np.bitwise_xor.reduce(shifted, axis=2).T

    def rotate(self, word: np.ndarray, bits: int) -> np.ndarray:
        return (word << np.uint64(bits)) | (word >> np.uint64(64 - bits))

    def fold(self, word: np.ndarray, bits: int) -> np.ndarray:
        return word ^ (word >> np.uint64(bits))

    def multiply(self, word: np.ndarray, factor: int) -> np.ndarray:
        return word * np.uint64(factor)


WordOps = SqlWordOps | NumpyWordOps
Word = str | np.ndarray
