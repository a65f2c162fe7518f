"""The expected results of :mod:`keyload.queries.loads`, in DuckDB SQL."""

from keyload.queries.dataset_sql import (
    BULK_FIELDS,
    BULK_LINES,
    BULK_RECORDS,
    DUMP_COLUMNS,
    DUMP_TYPES,
    ONLINE_RECORDS,
    PADDED_RECORDS,
    TABLE_COLUMNS,
    with_verdict,
    latest_per_key,
    upsert_into_stored,
    valid,
    with_token,
)
from keyload.queries.scans_sql import FULL_WIDTH_TRACER_LINES


def _new_table(records: str, bound_columns: str = DUMP_COLUMNS) -> str:
    return f"""(
        SELECT {TABLE_COLUMNS} FROM particle WHERE false UNION ALL BY NAME SELECT {bound_columns} FROM {latest_per_key(records)}
    )"""


BULK_WRITE = f"SELECT * FROM {with_token(_new_table(BULK_RECORDS))}"

BULK_WRITE_PADDED = f"SELECT * FROM {with_token(_new_table(PADDED_RECORDS))}"

BULK_APPEND = (
    f"SELECT * FROM {with_token(upsert_into_stored(PADDED_RECORDS, DUMP_TYPES))}"
)

BULK_WRITE_BY_SUBDOMAIN = f"""
    SELECT {DUMP_COLUMNS}, token,
        row_number() OVER (PARTITION BY subdom, family ORDER BY time DESC, part_id) AS row_in_partition
    FROM {with_token(latest_per_key(BULK_RECORDS, "subdom, family, time, part_id"), {"subdom": "int", "family": "int"})}
"""

LOAD_TABLE = f"SELECT * FROM {upsert_into_stored(ONLINE_RECORDS, DUMP_TYPES)}"

BIND_CONSTANTS = f"""
    WITH stamped AS (SELECT *, 'run-1' AS block FROM {PADDED_RECORDS})
    SELECT * FROM {upsert_into_stored("stamped", {**DUMP_TYPES, "block": "text"})}
"""

LEADING_FIELD_TYPES = dict(list(DUMP_TYPES.items())[:5])
CONFORM_TO_TABLE = f"""
    WITH cut AS (SELECT file_id, line_no, fields[:5] AS fields FROM {BULK_FIELDS})
    SELECT * FROM {_new_table(valid(with_verdict("cut", LEADING_FIELD_TYPES)), ", ".join(LEADING_FIELD_TYPES))}
"""

CUSTOM_CONVERTER = rf"""
    WITH tracers AS (
        SELECT *,
            if(regexp_full_match(fields[5], '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
               try_cast(fields[5] AS timestamp), NULL) AS released_at,
            if(regexp_full_match(fields[6], '[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]'),
               length(fields[6]) = 4, NULL) AS inert,
            if(regexp_full_match(fields[7], '[+-]?\d{{1,8}}(\.\d{{1,4}})?'),
               try_cast(fields[7] AS decimal(12, 4)), NULL) AS dose,
            CASE WHEN fields[8] = '[]' THEN []
                 WHEN fields[8] LIKE '[%]' THEN string_split(fields[8][2:-2], ',') END AS tags
        FROM {FULL_WIDTH_TRACER_LINES}
    ),
    records AS (
        SELECT * FROM tracers
        WHERE part_id IS NOT NULL AND diameter IS NOT NULL AND density IS NOT NULL
            AND (released_at IS NOT NULL OR fields[5] = 'NA') AND (inert IS NOT NULL OR fields[6] = 'NA')
            AND (dose IS NOT NULL OR fields[7] = 'NA') AND (tags IS NOT NULL OR fields[8] = 'NA')
    )
    SELECT part_id, label, diameter, density, released_at, inert, dose, tags FROM {latest_per_key("records", "part_id")}
"""

LOAD_STRICT = f"""
    WITH lines AS MATERIALIZED {BULK_LINES},
    files AS (
        SELECT file_id, min(line_no) FILTER (is_rejected) AS first_bad_line,
            arg_min(verdict, line_no) FILTER (is_rejected) AS reason
        FROM lines GROUP BY file_id
    ),
    loaded AS (SELECT * FROM lines JOIN files USING (file_id) WHERE reason IS NULL AND verdict = 'valid')
    SELECT file_id, if(reason IS NULL, 'loaded', 'failed') AS status, first_bad_line, reason,
        (SELECT count(*) FROM loaded WHERE file_id = files.file_id) AS n_records,
        (SELECT count(*) FROM {latest_per_key("loaded")} WHERE file_id = files.file_id) AS n_rows
    FROM files
"""

LOAD_RESUME = f"""
    WITH counted AS (SELECT *, count(*) OVER (PARTITION BY part_id, time) AS n_writes FROM {ONLINE_RECORDS})
    SELECT {DUMP_COLUMNS}, file_id, n_writes FROM {latest_per_key("counted")}
"""

EXPORT_AND_RELOAD = rf"SELECT {TABLE_COLUMNS} FROM particle WHERE regexp_matches(block, '[|\r\n]') IS NOT TRUE"

# The rows sent by a batched write. The assignment of rows to batches is unspecified.
DELIVERED_ROWS = f"SELECT {DUMP_COLUMNS} FROM {latest_per_key(ONLINE_RECORDS)}"
