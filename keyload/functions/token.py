"""Compute the Cassandra Murmur3 token of a partition key.

A token is the first 64 bits, signed, of MurmurHash3 x64-128 with seed 0 over the serialized key. Cassandra
differs from the reference hash in two ways: tail bytes after the last full block are sign-extended, and the minimum
token is mapped to the maximum. Numbers are serialized big-endian and strings as UTF-8. A composite key encodes
each column as a two-byte length prefix, the value bytes and a zero byte.

The hash is implemented once, on top of wrapping 64-bit arithmetic with two backends. Short integer keys use SQL
expressions and stay in generated JVM code. Other keys use NumPy in an Arrow UDF, because SQL can neither iterate
over strings efficiently nor access the raw bits of a double.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from keyload.errors import LoadRefused
from keyload.functions.words import NumpyWordOps, SqlWordOps, Word, WordOps

TOKEN_COLUMN = "_token"
MIN_TOKEN = -(2**63)
MAX_TOKEN = 2**63 - 1

# MurmurHash3 x64-128 constants, one for each of the two 64-bit lanes.
WORD_MULTIPLIERS = (0x87C37B91114253D5, 0x4CF5AD432745937F)
WORD_ROTATIONS = (31, 33)
STATE_ROTATIONS = (27, 31)
STATE_OFFSETS = (0x52DCE729, 0x38495AB5)
FMIX_MULTIPLIERS = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)
BLOCK_BYTES = 16

INTEGER_BYTES = {"int": 4, "bigint": 8}
KEY_TYPES = (*INTEGER_BYTES, "float", "double", "string", "binary")
MAX_SQL_KEY_COLUMNS = 2


def validate_partition_key(key_types: Mapping[str, str]) -> None:
    """Raise ``LoadRefused`` if the partition key (column name to type) is empty or has an unsupported type."""
    if not key_types:
        raise LoadRefused("a token needs at least one partition key column")
    for name, data_type in key_types.items():
        if data_type not in KEY_TYPES:
            raise LoadRefused(
                f"partition key column {name} has type {data_type}; use one of {', '.join(KEY_TYPES)}"
            )


def with_token(
    df: DataFrame, key_columns: Sequence[str], output_column: str = TOKEN_COLUMN
) -> DataFrame:
    """Add a column with the token of ``key_columns``. The token is null if any key column is null or empty."""
    return with_tokens(df, {output_column: key_columns})


def with_tokens(df: DataFrame, keys: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add a token column for each entry in ``keys``, like :func:`with_token`. All UDFs share one Python round trip."""
    column_types, udf_columns = dict(df.dtypes), {}
    for output_column, key_columns in keys.items():
        key_types = {column: column_types[column] for column in key_columns}
        validate_partition_key(key_types)
        if len(key_columns) <= MAX_SQL_KEY_COLUMNS and all(
            data_type in INTEGER_BYTES for data_type in key_types.values()
        ):
            df = _with_integer_token(df, key_types, output_column)
        else:
            # Mark the UDF nondeterministic so that a filter on the token does not make Spark evaluate it twice.
            udf_columns[output_column] = arrow_udf(
                _hash_key_arrays, "bigint"
            ).asNondeterministic()(*key_columns)
    return df.withColumns(udf_columns)


def _mix_word(ops: WordOps, word: Word, lane: int) -> Word:
    word = ops.rotate(ops.multiply(word, WORD_MULTIPLIERS[lane]), WORD_ROTATIONS[lane])
    return ops.multiply(word, WORD_MULTIPLIERS[1 - lane])


def _mix_block(
    ops: WordOps, state: Sequence[Word], block: Sequence[Word]
) -> list[Word]:
    state = list(state)
    for lane in (0, 1):
        mixed = ops.rotate(
            ops.xor(state[lane], _mix_word(ops, block[lane], lane)),
            STATE_ROTATIONS[lane],
        )
        mixed = ops.multiply(ops.add(mixed, state[1 - lane]), 5)
        state[lane] = ops.add(mixed, ops.constant(STATE_OFFSETS[lane]))
    return state


def _fmix64(ops: WordOps, word: Word) -> Word:
    for multiplier in FMIX_MULTIPLIERS:
        word = ops.multiply(ops.fold(word, 33), multiplier)
    return ops.fold(word, 33)


def _finish(
    ops: WordOps, state: Sequence[Word], tail: Sequence[Word], length: Word
) -> Word:
    state = list(state)
    for lane, word in enumerate(tail):
        state[lane] = ops.xor(state[lane], _mix_word(ops, word, lane))
    h1, h2 = (ops.xor(word, length) for word in state)
    h1 = ops.add(h1, h2)
    return ops.add(_fmix64(ops, h1), _fmix64(ops, ops.add(h1, h2)))


def _with_integer_token(
    df: DataFrame, key_types: Mapping[str, str], output_column: str
) -> DataFrame:
    key_bytes = []
    for column, data_type in key_types.items():
        # Coalesce nulls here and restore them at the end, to avoid a null check in every step.
        width, value_expr = INTEGER_BYTES[data_type], f"coalesce(`{column}`, 0L)"
        signed_bytes = [
            f"shiftright(shiftleft({value_expr}, {64 - 8 * (width - i)}), 56)"
            for i in range(width)
        ]
        key_bytes += (
            signed_bytes
            if len(key_types) == 1
            else ["0L", f"{width}L", *signed_bytes, "0L"]
        )

    ops = SqlWordOps()
    tail_start = len(key_bytes) // BLOCK_BYTES * BLOCK_BYTES
    state = ["0L", "0L"]
    for start in range(0, tail_start, BLOCK_BYTES):
        unsigned_bytes = [
            f"({byte} & 255)" for byte in key_bytes[start : start + BLOCK_BYTES]
        ]
        state = _mix_block(ops, state, ops.from_bytes(unsigned_bytes))
    token = _finish(
        ops, state, ops.from_bytes(key_bytes[tail_start:]), ops.constant(len(key_bytes))
    )
    has_null = " OR ".join(f"`{column}` IS NULL" for column in key_types)
    return ops.add_result(
        df,
        f"if({has_null}, NULL, if({token} = {MIN_TOKEN}L, {MAX_TOKEN}L, {token}))",
        output_column,
    )


def _serialize_column(column: pa.Array) -> pa.Array:
    """Serialize each value to Cassandra's binary format. Nulls become empty byte strings."""
    if not (pa.types.is_integer(column.type) or pa.types.is_floating(column.type)):
        return column.cast(pa.large_binary()).fill_null(b"")
    values = column.fill_null(0).to_numpy()
    if values.dtype.kind == "f":
        values = np.where(np.isnan(values), np.nan, values + 0)
    data = pa.py_buffer(values.astype(values.dtype.newbyteorder(">")).tobytes())
    encoded = pa.Array.from_buffers(
        pa.binary(values.itemsize), len(values), [None, data]
    )
    return pc.if_else(column.is_valid(), encoded.cast(pa.large_binary()), b"")


def _hash_key_arrays(*columns: pa.Array) -> pa.Array:
    components = [_serialize_column(column) for column in columns]
    lengths = [pc.binary_length(component).to_numpy() for component in components]
    keys = components[0]
    if len(components) > 1:
        terminator = pa.scalar(b"\0", pa.large_binary())
        empty_separator = pa.scalar(b"", pa.large_binary())
        length_prefixes = [
            _serialize_column(pa.array(length.astype(np.uint16))) for length in lengths
        ]
        segments = [
            segment
            for prefix, component in zip(length_prefixes, components)
            for segment in (prefix, component, terminator)
        ]
        keys = pc.binary_join_element_wise(*segments, empty_separator)
    return pa.array(_hash_byte_strings(keys), mask=np.min(lengths, axis=0) == 0)


def _hash_byte_strings(keys: pa.Array) -> np.ndarray:
    _, offset_buffer, data_buffer = keys.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        keys.offset : keys.offset + len(keys) + 1
    ]
    data = np.append(
        np.frombuffer(data_buffer or b"", np.uint8), np.zeros(BLOCK_BYTES, np.uint8)
    )
    cursor = offsets[:-1].copy()
    end = offsets[1:]
    byte_offsets = np.arange(BLOCK_BYTES)

    ops = NumpyWordOps()
    state = np.zeros((2, len(keys)), np.uint64)
    active = np.flatnonzero(end - cursor >= BLOCK_BYTES)
    while active.size:
        block = data[cursor[active, None] + byte_offsets].view("<u8").T
        state[:, active] = _mix_block(ops, state[:, active], block)
        cursor[active] += BLOCK_BYTES
        active = active[end[active] - cursor[active] >= BLOCK_BYTES]

    positions = cursor[:, None] + byte_offsets
    tail = np.where(positions < end[:, None], data[positions].view(np.int8), 0)
    tokens = _finish(
        ops, state, ops.from_bytes(tail), np.diff(offsets).astype(np.uint64)
    ).view(np.int64)
    return np.where(tokens == MIN_TOKEN, MAX_TOKEN, tokens)
