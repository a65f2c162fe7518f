"""Generators for small input tables that cover the edge cases of each format.

All data is synthetic, and much of it is deliberately malformed. Key cardinality is low, so nearly every key
is inserted, updated and deleted many times, and the line tables share file IDs and line numbers.
"""

from __future__ import annotations

import datetime
import math
import random
from collections.abc import Callable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BOM = "\N{BYTE ORDER MARK}"
PART_IDS = (
    7,
    7,
    7,
    7,
    7,
    0,
    1,
    -1,
    128,
    255,
    2**31,
    2**53 + 1,
    2**53 + 2,
    2**63 - 1,
    -(2**63),
)
TIMES = (
    0.0,
    0.005,
    0.01,
    0.02,
    0.5,
    -1.5,
    1e300,
    -1e308,
    1.7e308,
    math.inf,
    -math.inf,
    math.nan,
)
FILE_IDS = (-(2**63), -5, 0, 2, 9, 10, 11, 100, 2**40, 2**63 - 1)
LINE_NUMBERS = (-3, 0, *range(1, 25), 2**20, 2**20 + 1, 2**45)
TEXTS = (
    "",
    "a",
    "A",
    " a ",
    "null",
    '"q"',
    "é",
    "e\N{COMBINING ACUTE ACCENT}",
    "\N{GRINNING FACE}" * 9,
    "x" * 300,
)
SPECIAL_CHAR_TEXTS = (
    "a,b",
    "a|b",
    "\\",
    f"{BOM}a",
    "\0",
    "a\N{LINE SEPARATOR}b",
    "\x85",
    "\t",
)

VALID_VALUES = {
    "bigint": [*map(str, PART_IDS), "+7", "0007", "-0"],
    "int": ["1", "2", "+2", "-3", "0" * 30 + "1", "2147483647", "-2147483648"],
    "double": [
        "0",
        "-0.0",
        "0.005",
        "5E-3",
        ".01",
        "0.02d",
        " 0.5\t",
        "0x1p-1",
        "-1.5f",
        "1e999",
        "NaN",
        "-Infinity",
    ],
    "float": [
        "1",
        "16777217",
        "1.00000017881393432617187499",
        "1e40",
        "-1e-50",
        "1.4e-45",
        "0X1.8P3",
        "-NaN",
    ],
    "text": [*TEXTS, *TEXTS, *SPECIAL_CHAR_TEXTS],
    "timestamp": [
        "2025-02-17 10:44:02",
        "2024-02-29 00:00:00",
        "1582-10-10 00:00:00",
        "0001-01-01 00:00:00",
        "NA",
    ],
    "boolean": ["true", "FALSE", "tRuE", "NA"],
    "decimal": ["4.6761", "-0", "+99999999.9999", "NA"],
    "list<text>": ["[]", "[,]", "[a,,a]", "[[]]", "[ ]", "NA"],
}
INVALID_VALUES = [
    *(
        "",
        " ",
        " 7",
        "7.0",
        "1e3",
        "1_000",
        "nan",
        "inf",
        "1D3",
        "1D3D4",
        '"1"',
        "0x1",
        ".",
        "+",
        "1e",
        "NaNd",
        "***",
    ),
    *(
        "2147483648",
        "9223372036854775808",
        "\N{ARABIC-INDIC DIGIT SEVEN}",
        "\N{MINUS SIGN}1",
        "\N{NO-BREAK SPACE}1",
    ),
    *(
        "2025-02-29 10:00:00",
        "2025-02-17 24:00:00",
        "2025-02-17 10:44:60",
        "2025-2-17 10:44:02",
        "t",
        "[",
        "na",
    ),
    *("1.00001", "123456789", "fal\N{LATIN SMALL LETTER LONG S}e"),
]

DUMP_FIELD_TYPES = ["double", "bigint", *["double"] * 6, *["int"] * 3]
TRACER_FIELD_TYPES = [
    "bigint",
    "text",
    "float",
    "float",
    "timestamp",
    "boolean",
    "decimal",
    "list<text>",
]
MOTION_COLUMNS = ("xcoord", "xvelo", "ycoord", "yvelo", "zcoord", "zvelo")
TARGET_SCHEMAS = {
    "flow.particle": [
        ("part_id", "bigint", "partition"),
        ("time", "double", "clustering"),
        ("block", "text", None),
        *((name, "int", None) for name in ("family", "par_type", "subdom")),
        *((name, "double", None) for name in MOTION_COLUMNS),
    ],
    "flow.member": [
        ("block", "text", "partition"),
        ("size", "float", "partition"),
        ("line", "text", "clustering"),
        ("file_id", "bigint", None),
        ("record", "double", None),
        ("seen_at", "timestamp", None),
    ],
    "Flow.seen": [("select", "int", "partition")],
    "../odd.a.b": [
        ("Id", "int", "partition"),
        ("id", "text", None),
        ("_token", "int", None),
        ("`a.b' ", "int", None),
    ],
    "flow.keyless": [("level", "double", None), ("label", "text", None)],
}


def write_edge_case_tables(folder: Path, seed: int) -> None:
    rng = random.Random(seed)
    tables = {
        "particle": _stored(rng),
        "particle_lines": _generate_dump_rows(rng),
        "padded_lines": _generate_line_rows(
            rng, lambda: _generate_line(rng, DUMP_FIELD_TYPES, " " * rng.randint(1, 3))
        ),
        "update_lines": _generate_line_rows(
            rng, lambda: _generate_line(rng, ["text", "int", "bigint", "double"], ",")
        ),
        "delete_lines": _generate_delete_rows(rng),
        "tracer_lines": _generate_line_rows(
            rng, lambda: _generate_line(rng, TRACER_FIELD_TYPES, "|")
        ),
        "load_requests": _generate_request_rows(rng),
        "target_columns": _build_catalog_rows(),
        "token_ring": _generate_ring_rows(rng),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(rng.sample(rows, len(rows)))
        for column in {"family", "par_type", "subdom", "column_no"} & {
            *table.column_names
        }:
            table = table.set_column(
                table.column_names.index(column), column, table[column].cast(pa.int32())
            )
        pq.write_table(table, folder / f"{name}.parquet")


def _generate_line(rng: random.Random, field_types: Sequence[str], sep: str) -> str:
    fields = [rng.choice(VALID_VALUES[field_type]) for field_type in field_types]
    index = rng.randrange(len(fields))
    malformed_lines = [
        sep.join([*fields[:index], rng.choice(INVALID_VALUES), *fields[index + 1 :]]),
        sep.join([*fields[:index], rng.choice(INVALID_VALUES), *fields[index + 1 :]]),
        sep.join([*fields[:index], "", *fields[index:]]),
        sep.join(fields[:index]) + sep * rng.randrange(3),
        rng.choice(
            [
                sep.join(fields) + sep,
                sep.join(fields * 2),
                BOM + sep.join(fields),
                '";"'.join(fields),
            ]
        ),
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.35 else sep.join(fields)


def _generate_line_rows(
    rng: random.Random, make_line: Callable[[], str], most: int = len(LINE_NUMBERS)
) -> list[dict]:
    return [
        {"file_id": file_id, "line_no": line_no, "line": make_line()}
        for file_id in FILE_IDS
        for line_no in rng.sample(LINE_NUMBERS, rng.randint(1, most))
    ]


def _generate_dump_rows(rng: random.Random) -> list[dict]:
    def make_valid_lines(*part_ids: int) -> list[str]:
        return [f"0,{part_id},-0.0,1,1,1,1,1,1,1,1" for part_id in part_ids]

    # Duplicate files, a reordered duplicate, a blank file, and a chain of files that each share one key with the next.
    files = {
        20: make_valid_lines(20, 21),
        21: make_valid_lines(20, 21),
        22: make_valid_lines(21, 20),
        23: ["", ",,"],
    }
    files |= {
        file_id: make_valid_lines(file_id, file_id + 1) for file_id in range(30, 42)
    }
    rows = _generate_line_rows(rng, lambda: _generate_line(rng, DUMP_FIELD_TYPES, ","))
    rows += [
        {"file_id": file_id, "line_no": file_id * index, "line": line}
        for file_id, lines in files.items()
        for index, line in enumerate(lines)
    ]
    # The last of these hours falls in the daylight saving time gap of many European time zones.
    hours = [
        None,
        datetime.datetime(1969, 12, 31, 23),
        *(datetime.datetime(2025, 3, 30, hour) for hour in range(3)),
    ]
    for row in rows:
        hour = rng.choice(hours)
        row["arrived_at"] = hour and hour + datetime.timedelta(
            microseconds=rng.choice([0, 1, 3_599_999_999])
        )
    return rows


def _generate_delete_rows(rng: random.Random) -> list[dict]:
    rows = _generate_line_rows(
        rng,
        lambda: _generate_line(
            rng, rng.choice([["bigint"], *[["bigint", "double"]] * 2]), ","
        ),
        most=8,
    )
    return [
        row
        | {"key_scope": rng.choice(["row", "row", "row", "partition", "Row", "a/b"])}
        for row in rows
    ]


def _stored(rng: random.Random) -> list[dict]:
    return [
        {
            "part_id": part_id,
            "time": time,
            "block": rng.choice(
                [None, None, "a\nb", "a\r", *TEXTS, *SPECIAL_CHAR_TEXTS]
            ),
            **{
                name: rng.choice([None, 1, 2, -(2**31)])
                for name in ("family", "par_type", "subdom")
            },
            **{
                name: rng.choice(
                    [None, -0.0, 5e-324, 2e23, 0.1 + 0.2, *TIMES[:5], math.nan]
                )
                for name in MOTION_COLUMNS
            },
        }
        for part_id in sorted({*PART_IDS, 1000, 1001})
        for time in rng.sample(TIMES, rng.randint(1, len(TIMES)))
    ]


def _generate_request_rows(rng: random.Random) -> list[dict]:
    rows = []
    for file_id in range(-10, 170):
        target = rng.choice(["flow.particle", *TARGET_SCHEMAS])
        bound_columns = [
            column
            for column in TARGET_SCHEMAS[target]
            if column[2] or rng.random() < 0.35
        ] or TARGET_SCHEMAS[target][:1]
        rng.shuffle(bound_columns)
        names, field_types = [name for name, _, _ in bound_columns], [
            field_type for _, field_type, _ in bound_columns
        ]
        sep = rng.choice(
            [None, None, "\N{SECTION SIGN}", "\N{GRINNING FACE}", *"|.*^\\$[-& \tEd0\n"]
        )
        lines = [
            _generate_line(rng, field_types, sep or ",")
            + rng.choice(["\n", "\r\n", "\r"])
            for _ in range(rng.randrange(9))
        ]
        request = {
            "file_id": file_id,
            "file_path": "inbox/same name.csv",
            "sep": sep,
            "reader": rng.choice([None, "positional", "collapse"]),
            "target_table": target,
            "bound_columns": names,
            "file_text": rng.choice(["", "", BOM, BOM * 2])
            + "".join(lines).removesuffix(rng.choice(["", "\n"])),
        }
        invalid_overrides = {
            "target_table": [None, "particle", "FLOW.particle", "."],
            "file_text": [None],
            "sep": ["", ",,", "e\N{COMBINING ACUTE ACCENT}"],
            "reader": ["", "Collapse"],
            "bound_columns": [
                None,
                [],
                names * 2,
                names[1:],
                [*names, None],
                [name.upper() for name in names],
            ],
        }
        request |= {
            name: rng.choice(values)
            for name, values in invalid_overrides.items()
            if rng.random() < 0.07
        }
        rows += [request] * rng.choice([1, 1, 3])
    return rows


def _build_catalog_rows() -> list[dict]:
    return [
        {
            "target_table": target,
            "column_name": name,
            "column_no": column_no,
            "column_type": column_type,
            "key_role": role,
        }
        for target, columns in TARGET_SCHEMAS.items()
        for column_no, (name, column_type, role) in enumerate(columns, start=1)
    ]


def _generate_ring_rows(rng: random.Random) -> list[dict]:
    particle_1_token = 6292367497774912474
    tokens = [
        particle_1_token - 1,
        particle_1_token,
        *(rng.randrange(-(2**63), 2**62) for _ in range(12)),
    ]
    node_states = {
        "007": "normal",
        "7": "normal",
        "rack 1/é=%": "normal",
        "": "normal",
        "new": "joining",
        "old": "leaving",
    }
    names = list(node_states)
    return [
        {
            "ring_token": token,
            "node_name": names[i % len(names)],
            "node_state": node_states[names[i % len(names)]],
        }
        for i, token in enumerate([*tokens, rng.choice([-(2**63), 2**63 - 1])])
    ]
