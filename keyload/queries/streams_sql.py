"""DuckDB reference queries that define the expected results of :mod:`keyload.queries.streams`.

The results are independent of micro-batch boundaries and restarts.
"""

from keyload.queries.dataset_sql import (
    DUMP_COLUMNS,
    DUMP_TYPES,
    LATEST_FIRST_ORDER,
    ONLINE_LINES,
    ONLINE_RECORDS,
    PADDED_LINES,
    with_owner,
)
from keyload.queries.edits_sql import APPLY_MUTATION_LOG
from keyload.queries.loads_sql import LOAD_TABLE
from keyload.queries.requests_sql import CHECK_LOAD_REQUESTS, REQUEST_LINES, VALID_CELLS

STREAM_LOAD = LOAD_TABLE

STREAM_MUTATIONS = APPLY_MUTATION_LOG

STREAM_LATEST_POSITION = f"""
    SELECT {DUMP_COLUMNS}, count(*) OVER (PARTITION BY part_id) AS n_records FROM {ONLINE_RECORDS}
    QUALIFY row_number() OVER (PARTITION BY part_id ORDER BY time DESC, {LATEST_FIRST_ORDER}) = 1
"""

STREAM_LOAD_PROGRESS = f"""
    SELECT date_trunc('hour', arrived_at) AS hour_start, count(*) AS n_lines,
        count(*) FILTER (verdict = 'valid') AS n_valid, count(*) FILTER (is_rejected) AS n_rejected,
        sum(strlen(line) + 1)::bigint AS n_bytes
    FROM {ONLINE_LINES} WHERE arrived_at IS NOT NULL GROUP BY ALL
"""

STREAM_QUARANTINE = f"""
    SELECT file_id, verdict AS reason, count(*) AS n_rejected, min(line_no) AS first_line_no,
        arg_min(line, line_no) AS first_line
    FROM {PADDED_LINES} WHERE is_rejected GROUP BY ALL
"""

STREAM_DROP_RESENT = f"""
    SELECT DISTINCT {", ".join(f"if({name} = 0, 0, {name}) AS {name}" for name in DUMP_TYPES)} FROM {ONLINE_RECORDS}
"""

STREAM_LOAD_REQUESTS = f"""
    WITH lines AS (SELECT file_id, count(*) AS n_lines FROM {REQUEST_LINES} GROUP BY file_id),
    records AS (SELECT file_id, count(DISTINCT line_no) AS n_records FROM {VALID_CELLS} GROUP BY file_id)
    SELECT file_id, if(verdict = 'ok', 'loaded', 'refused') AS status,
        if(verdict = 'ok', coalesce(n_records, 0), NULL) AS n_valid, coalesce(n_lines, 0) - n_valid AS n_rejected
    FROM ({CHECK_LOAD_REQUESTS}) LEFT JOIN lines USING (file_id) LEFT JOIN records USING (file_id)
"""

# Records that the nodes should receive. The assignment of records to batches is unspecified.
FORWARDED_RECORDS = f"""
    SELECT file_id, line_no, part_id, time, node_name
    FROM {with_owner(f"(SELECT file_id, line_no, part_id, time FROM {ONLINE_RECORDS})")}
"""
