"""The expected results of :mod:`keyload.queries.audits`, in DuckDB SQL."""

from keyload.queries.dataset_sql import (
    BULK_LINES,
    BULK_RECORDS,
    CURRENT_RING,
    DUMP_COLUMNS,
    DUMP_TYPES,
    LATEST_FIRST_ORDER,
    ONLINE_RECORDS,
    VALUE_TYPES,
    VALUES,
    with_verdict,
    latest_per_key,
    valid,
    with_owner,
)

DIFF_CONDITIONS = {
    name: f"old.{name} IS DISTINCT FROM new.{name}" for name in sorted(VALUE_TYPES)
}
ANY_DIFF_CONDITION = f"({' OR '.join(DIFF_CONDITIONS.values())})"
CHANGED_COLUMN_EXPRS = ", ".join(
    f"if({condition}, '{name}', NULL)" for name, condition in DIFF_CONDITIONS.items()
)

LOAD_REPORT = f"""
    SELECT file_id, count(*) AS n_lines, count(*) FILTER (verdict = 'blank') AS n_blank,
        count(*) FILTER (is_rejected) AS n_rejected, count(*) FILTER (verdict = 'valid') AS n_valid,
        count(DISTINCT (part_id, time)) FILTER (verdict = 'valid') AS n_keys,
        count(DISTINCT part_id) FILTER (verdict = 'valid') AS n_particles
    FROM {BULK_LINES} GROUP BY file_id
"""

VALIDATE_ROWS = f"SELECT file_id, line_no, verdict AS reason, column_name, line FROM {BULK_LINES} WHERE is_rejected"

REPAIR_REJECTS = rf"""
    WITH lines AS MATERIALIZED {BULK_LINES},
    mended AS (
        SELECT file_id, line_no, [
            regexp_replace(
                regexp_replace(trim(field, ' '), '(\d)D([-+\d])', '\1E\2', 'g'), '(\d)D([-+\d])', '\1E\2', 'g'
            )
            FOR field IN string_split(translate(replace(line, '"', ''), ';' || chr(8722) || chr(160), ',- '), ',')
            IF trim(field, ' ') != ''
        ] AS fields
        FROM lines WHERE is_rejected
    ),
    repaired AS {valid(with_verdict("mended", DUMP_TYPES))},
    lasts AS (
        SELECT part_id, time, max([file_id, line_no]) AS last_line
        FROM (FROM repaired UNION ALL BY NAME FROM {valid("lines")}) GROUP BY ALL
    )
    SELECT file_id, line_no, {DUMP_COLUMNS}, [file_id, line_no] = last_line AS is_latest
    FROM repaired JOIN lasts USING (part_id, time)
"""

DEDUP_LAST_WRITE = f"""
    WITH records AS MATERIALIZED {BULK_RECORDS}
    SELECT file_id, line_no, {DUMP_COLUMNS}, n_writes, n_versions
    FROM {latest_per_key("records")} JOIN (
        SELECT part_id, time, count(*) AS n_writes, count(DISTINCT ({VALUES})) AS n_versions FROM records GROUP BY ALL
    ) USING (part_id, time)
"""

ARRIVAL_ORDER_CONFLICTS = f"""
    WITH records AS MATERIALIZED {ONLINE_RECORDS},
    old AS (
        SELECT * FROM records
        QUALIFY row_number() OVER (PARTITION BY part_id, time ORDER BY arrived_at DESC NULLS LAST, {LATEST_FIRST_ORDER}) = 1
    )
    SELECT part_id, time, new.file_id, new.line_no,
        old.file_id AS stale_file_id, old.line_no AS stale_line_no, old.arrived_at AS stale_arrived_at
    FROM {latest_per_key("records")} new JOIN old USING (part_id, time) WHERE {ANY_DIFF_CONDITION}
"""

LOAD_CHANGE_FEED = f"""
    SELECT part_id, time, if(old.part_id IS NULL, 'insert', 'update') AS change_kind,
        list_filter([{CHANGED_COLUMN_EXPRS}], lambda name: name IS NOT NULL) AS changed_columns, file_id, line_no
    FROM {latest_per_key(ONLINE_RECORDS)} new LEFT JOIN particle old USING (part_id, time) WHERE {ANY_DIFF_CONDITION}
"""

RECONCILE_TOKEN_RANGES = f"""
    WITH outcomes AS (
        SELECT part_id, CASE WHEN old.part_id IS NULL THEN 'missing' WHEN new.part_id IS NULL THEN 'extra'
                             WHEN {ANY_DIFF_CONDITION} THEN 'different' ELSE 'equal' END AS outcome
        FROM {latest_per_key(ONLINE_RECORDS)} new FULL JOIN particle old USING (part_id, time)
    )
    SELECT ring_token, node_name,
        count(*) FILTER (outcome = 'equal') AS n_equal, count(*) FILTER (outcome = 'different') AS n_different,
        count(*) FILTER (outcome = 'missing') AS n_missing, count(*) FILTER (outcome = 'extra') AS n_extra
    FROM {CURRENT_RING} LEFT JOIN {with_owner("outcomes")} USING (ring_token, node_name) GROUP BY ALL
"""

TRAJECTORY_GAPS = """
    SELECT *, try_cast(round((gap_end - gap_start) / 0.005::double) AS bigint) - 1 AS n_missing
    FROM (
        SELECT part_id, lag(time) OVER (PARTITION BY part_id ORDER BY time) AS gap_start, time AS gap_end
        FROM particle WHERE isfinite(time)
    ) WHERE gap_end - gap_start > 0.0075::double
"""

DUPLICATE_FILES = """
    SELECT file_id, len(content) AS n_lines, count(*) OVER copies AS n_copies, max(file_id) OVER copies AS keep_file_id
    FROM (SELECT file_id, list(line ORDER BY line_no) AS content FROM particle_lines GROUP BY file_id)
    WINDOW copies AS (PARTITION BY content)
"""

SUPERSEDED_FILES = f"""
    SELECT file_id, count(age) AS n_records, count(*) FILTER (age = 1) AS n_rows, n_rows = 0 AS is_superseded
    FROM (SELECT DISTINCT file_id FROM particle_lines) LEFT JOIN (
        SELECT file_id, row_number() OVER (PARTITION BY part_id, time ORDER BY {LATEST_FIRST_ORDER}) age FROM {BULK_RECORDS}
    ) USING (file_id)
    GROUP BY file_id
"""


def file_pairs_sharing_keys(records: str) -> str:
    """Return a subquery that counts the shared keys for each pair of overlapping files."""
    return f"""(
        WITH keys AS MATERIALIZED (SELECT DISTINCT file_id, part_id, time FROM {records})
        SELECT a.file_id AS file_a, b.file_id AS file_b, count(*) AS n_keys
        FROM keys a JOIN keys b USING (part_id, time) GROUP BY ALL
    )"""


OVERLAPPING_FILE_GROUPS = f"""
    WITH RECURSIVE links AS MATERIALIZED {file_pairs_sharing_keys(BULK_RECORDS)},
    reach (file_id, other) AS (
        SELECT DISTINCT file_id, file_id FROM particle_lines
        UNION SELECT file_id, file_b FROM reach JOIN links ON other = file_a
    )
    SELECT file_id, min(other) AS group_id, count(*) AS n_files FROM reach GROUP BY file_id
"""

FILE_LOAD_WAVES = f"""
    WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM {file_pairs_sharing_keys(ONLINE_RECORDS)} WHERE file_a < file_b),
    chains (file_id, length) AS (
        SELECT DISTINCT file_id, 1 FROM particle_lines
        UNION SELECT file_b, length + 1 FROM chains JOIN links ON file_id = file_a
    )
    SELECT file_id, max(length) AS wave_no, (SELECT count(*) FROM links WHERE file_b = file_id) AS n_before
    FROM chains GROUP BY file_id
"""
