"""DuckDB SQL builders for text parsing, token hashing and ring lookups, used to compose the expected results.

This module shares no code with the Spark jobs, so a bug in either implementation shows up as a mismatch.
"""

from __future__ import annotations

from collections.abc import Mapping

MOTION_COLUMNS = ("xcoord", "ycoord", "zcoord", "xvelo", "yvelo", "zvelo")
VALUE_TYPES = {
    **dict.fromkeys(MOTION_COLUMNS, "double"),
    **dict.fromkeys(("par_type", "subdom", "family"), "int"),
}
KEY_TYPES = {"part_id": "bigint", "time": "double"}
DUMP_TYPES = {"time": "double", "part_id": "bigint", **VALUE_TYPES}

VALUES = ", ".join(VALUE_TYPES)
DUMP_COLUMNS = ", ".join(DUMP_TYPES)
TABLE_VALUE_COLUMNS = ("block", *sorted(VALUE_TYPES))
TABLE_COLUMNS = ", ".join([*KEY_TYPES, *TABLE_VALUE_COLUMNS])
LATEST_FIRST_ORDER = "file_id DESC, line_no DESC"

# Accepted formats for floating-point literals.
DECIMAL_NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?"
HEX_NUMBER_PATTERN = (
    r"([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[dDfF]?"
)


def split(reader: str, sep: str = "','", line: str = "line") -> str:
    """Return an expression that splits a line into fields. ``sep`` and ``line`` are SQL expressions."""
    if reader == "collapse":
        return f"list_filter(string_split({line}, {sep}), lambda field: field != '')"
    return (
        f"if(rtrim({line}, {sep}) = '', [], string_split(rtrim({line}, {sep}), {sep}))"
    )


def convert(text: str, data_type: str) -> str:
    """Return an expression that casts a field to the store's ``data_type``, or to null if the field is invalid."""
    if data_type == "text":
        return text
    if data_type in ("int", "bigint"):
        return f"if(regexp_full_match({text}, '[+-]?[0-9]+'), try_cast({text} AS {data_type}), NULL)"
    trimmed = rf"regexp_replace({text}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    sign, integer, fraction, exponent = (
        f"regexp_extract({trimmed}, '{HEX_NUMBER_PATTERN}', {group})"
        for group in (1, 2, 3, 4)
    )
    return f"""CASE
        WHEN regexp_full_match({trimmed}, '{DECIMAL_NUMBER_PATTERN}') THEN rtrim({trimmed}, 'dDfF')::{data_type}
        WHEN regexp_full_match({trimmed}, '[+-]?(NaN|Infinity)') THEN {trimmed}::{data_type}
        WHEN regexp_full_match({trimmed}, '{HEX_NUMBER_PATTERN}') THEN (
            ({sign} || '1')::double * try_cast('0x' || {integer} || {fraction} AS ubigint)
            / pow(16, length({fraction})) * pow(2, {exponent}::double)
        )::varchar::{data_type}
    END"""


def with_fields(lines: str, reader: str, sep: str = ",") -> str:
    return f"(SELECT *, {split(reader, repr(sep))} AS fields FROM {lines})"


def with_converted_fields(split_lines: str, types: Mapping[str, str]) -> str:
    """Add a typed column for each element of ``fields``, converting each one independently."""
    values = (
        f"{convert(f'fields[{i}]', data_type)} AS {name}"
        for i, (name, data_type) in enumerate(types.items(), start=1)
    )
    return f"(SELECT *, {', '.join(values)} FROM {split_lines})"


def with_verdict(split_lines: str, types: Mapping[str, str]) -> str:
    """Validate each line, adding its typed values, its ``verdict`` and the first invalid ``column_name``."""
    null_checks = " ".join(f"WHEN {name} IS NULL THEN '{name}'" for name in types)
    return f"""(
        SELECT * {"REPLACE (if(time = 0, 0, time) AS time)" if "time" in types else ""},
            CASE WHEN len(fields) != {len(types)} THEN NULL {null_checks} END AS column_name,
            CASE WHEN len(fields) = 0 THEN 'blank'
                 WHEN len(fields) < {len(types)} THEN 'too_few_fields'
                 WHEN len(fields) > {len(types)} THEN 'too_many_fields'
                 WHEN column_name IS NOT NULL THEN 'bad_value'
                 ELSE 'valid' END AS verdict,
            verdict NOT IN ('blank', 'valid') AS is_rejected
        FROM {with_converted_fields(split_lines, types)}
    )"""


def valid(validated_lines: str) -> str:
    return f"(SELECT * FROM {validated_lines} WHERE verdict = 'valid')"


def latest_per_key(records: str, key: str = "part_id, time") -> str:
    return f"(SELECT * FROM {records} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {LATEST_FIRST_ORDER}) = 1)"


def upsert_into_stored(records: str, bound_columns: Mapping[str, str]) -> str:
    """Return a subquery that upserts the latest record per key into the stored table, setting only ``bound_columns``."""
    values = (
        (
            f"if(new.part_id IS NULL, old.{name}, new.{name}) AS {name}"
            if name in bound_columns
            else f"old.{name}"
        )
        for name in TABLE_VALUE_COLUMNS
    )
    return f"""(
        SELECT part_id, time, {", ".join(values)}
        FROM particle old FULL JOIN {latest_per_key(records)} new USING (part_id, time)
    )"""


BULK_FIELDS = with_fields("particle_lines", "positional")
BULK_LINES = with_verdict(BULK_FIELDS, DUMP_TYPES)
ONLINE_LINES = with_verdict(with_fields("particle_lines", "collapse"), DUMP_TYPES)
PADDED_LINES = with_verdict(with_fields("padded_lines", "collapse", " "), DUMP_TYPES)
BULK_RECORDS = valid(BULK_LINES)
ONLINE_RECORDS = valid(ONLINE_LINES)
PADDED_RECORDS = valid(PADDED_LINES)

# MurmurHash3 x64-128 constants.
MURMUR3_BLOCK_MULTIPLIERS = (0x87C37B91114253D5, 0x4CF5AD432745937F)
MURMUR3_STATE_OFFSETS = (0x52DCE729, 0x38495AB5)
MURMUR3_FINALIZER_MULTIPLIERS = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)


def _word(number: int) -> str:
    return f"{number}::uhugeint"


def _wrap_uint64(value: str) -> str:
    return f"(({value}) & {_word(2**64 - 1)})"


def _rotate_left(word: str, bits: int) -> str:
    return _wrap_uint64(f"({word} * {_word(2**64 + 1)}) >> {_word(64 - bits)}")


def _mix_block_word(offset: str, lane: int, sign_bits: int = 0) -> str:
    """Return an expression that reads a lane's 64-bit word from the block at ``offset`` in ``bytes`` and mixes it."""
    byte = f"if(byte < 128, byte, byte | {_word(sign_bits)})"
    shifted = _wrap_uint64(f"{byte} << (8 * i - 8)::uhugeint")
    parts = f"list_transform(bytes[{offset} + {8 * lane + 1} : {offset} + {8 * lane + 8}], lambda byte, i: {shifted})"
    word = f"list_reduce({parts}, lambda a, b: xor(a, b), {_word(0)})"
    rotated = _rotate_left(
        _wrap_uint64(f"{word} * {_word(MURMUR3_BLOCK_MULTIPLIERS[lane])}"),
        (31, 33)[lane],
    )
    return _wrap_uint64(f"{rotated} * {_word(MURMUR3_BLOCK_MULTIPLIERS[1 - lane])}")


def _next_state(lane: int, other_state: str) -> str:
    mixed = _rotate_left(
        f"xor(state[{lane + 1}], {_mix_block_word('start', lane)})", (27, 31)[lane]
    )
    return _wrap_uint64(
        f"({mixed} + {other_state}) * {_word(5)} + {_word(MURMUR3_STATE_OFFSETS[lane])}"
    )


def key_bytes_hex(key: Mapping[str, str]) -> str:
    templates = {
        "text": "encode(nullif({0}, ''))",
        "double": "if(isnan({0}), 'nan', if({0} = 0, 0, {0}))::bit::blob",
    }
    parts = [
        f"hex({templates.get(data_type, '{0}::{1}::bit::blob').format(name, data_type)})"
        for name, data_type in key.items()
    ]
    if len(parts) > 1:
        parts = [
            f"printf('%04x', length({part}) // 2) || {part} || '00'" for part in parts
        ]
    return " || ".join(parts)


def with_token(
    rows: str, key: Mapping[str, str] | str | None = None, name: str = "token"
) -> str:
    """Add the token of ``key`` to ``rows``.

    ``key`` is a column-to-type mapping or a SQL expression for the hex-encoded key bytes. It defaults to ``part_id``.
    """
    key_hex = (
        key if isinstance(key, str) else key_bytes_hex(key or {"part_id": "bigint"})
    )
    first_state = _next_state(0, "state[2]")
    lanes = f"[first, {_wrap_uint64('first + second')}]"
    for multiplier in (*MURMUR3_FINALIZER_MULTIPLIERS, 1):
        lanes = f"list_transform({lanes}, lambda h: {_wrap_uint64(f'xor(h, h >> {_word(33)}) * {_word(multiplier)}')})"
    return f"""(
        WITH keyed AS MATERIALIZED (SELECT *, {key_hex} AS key_hex FROM {rows}),
        keys AS (
            SELECT key_hex, length(key_hex) // 2 AS size, size // 16 * 16 AS tail,
                list_transform(range(size), lambda i: ('0x' || key_hex[2 * i + 1 : 2 * i + 2])::int::uhugeint) AS bytes
            FROM (SELECT DISTINCT key_hex FROM keyed WHERE key_hex IS NOT NULL)
        ),
        blocks AS (
            SELECT *, list_reduce(
                range(0, tail, 16), lambda state, start: [{first_state}, {_next_state(1, first_state)}], [{_word(0)}, {_word(0)}]
            ) AS absorbed FROM keys
        ),
        tails AS (
            SELECT key_hex,
                xor(xor(absorbed[2], {_mix_block_word("tail", 1, 2**64 - 256)}), size::uhugeint) AS second,
                {_wrap_uint64(f"xor(xor(absorbed[1], {_mix_block_word('tail', 0, 2**64 - 256)}), size::uhugeint) + second")}
                    AS first
            FROM blocks
        ),
        finals AS (SELECT key_hex, {lanes} AS lanes FROM tails),
        hashes AS (SELECT key_hex, {_wrap_uint64("lanes[1] + lanes[2]")}::hugeint AS hash FROM finals)
        SELECT keyed.* EXCLUDE (key_hex),
            (hash - CASE WHEN hash > {2**63} THEN {2**64} WHEN hash = {2**63} THEN 1 ELSE 0 END)::bigint AS {name}
        FROM keyed LEFT JOIN hashes USING (key_hex)
    )"""


CURRENT_RING = (
    "(SELECT ring_token, node_name FROM token_ring WHERE node_state != 'joining')"
)
PLANNED_RING = (
    "(SELECT ring_token, node_name FROM token_ring WHERE node_state != 'leaving')"
)


def with_owner(rows: str, ring: str = CURRENT_RING, key: str | None = None) -> str:
    """Add each row's ``token``, plus the ``ring_token`` and ``node_name`` of the token range that contains it."""
    return f"""(
        SELECT * FROM (
            SELECT placed.*, coalesce(ring.ring_token, (SELECT min(ring_token) FROM {ring})) AS ring_token
            FROM {with_token(rows, key)} placed ASOF LEFT JOIN {ring} ring ON placed.token <= ring.ring_token
        ) JOIN {ring} USING (ring_token)
    )"""
