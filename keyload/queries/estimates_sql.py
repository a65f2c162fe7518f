"""The exact results that :mod:`keyload.queries.estimates` approximates, in DuckDB SQL."""

from keyload.queries.audits_sql import file_pairs_sharing_keys
from keyload.queries.dataset_sql import BULK_RECORDS, ONLINE_RECORDS, with_token

EXACT_KEY_COUNTS = f"WITH records AS MATERIALIZED {BULK_RECORDS} " + " UNION ALL ".join(
    f"SELECT '{key}' AS key_columns, count(*) AS n_records, count(DISTINCT ({key})) AS n_keys FROM records"
    for key in (
        "part_id",
        "time",
        "subdom,family",
        "part_id,time",
        "subdom,family,time",
    )
)

RECORD_TOKENS = (
    f"SELECT token FROM {with_token(f'(SELECT part_id FROM {BULK_RECORDS})')}"
)

EXACT_VALUE_COUNTS = f"""
    SELECT key_column, key_value, count(*) AS n_records
    FROM (
        SELECT unnest(['part_id', 'subdom', 'family']) AS key_column, unnest([part_id, subdom, family]) AS key_value
        FROM {BULK_RECORDS}
    ) GROUP BY ALL
"""

EXACT_FILE_OVERLAP = f"""
    WITH links AS MATERIALIZED {file_pairs_sharing_keys(BULK_RECORDS)},
    sizes AS (SELECT file_a AS file_id, n_keys FROM links WHERE file_a = file_b)
    SELECT file_a, file_b, links.n_keys / (a.n_keys + b.n_keys - links.n_keys) AS overlap
    FROM links JOIN sizes a ON a.file_id = file_a JOIN sizes b ON b.file_id = file_b WHERE file_a < file_b
"""

EXACT_STORED_KEYS = f"""
    SELECT DISTINCT part_id, time, particle.part_id IS NOT NULL AS is_stored
    FROM {ONLINE_RECORDS} LEFT JOIN particle USING (part_id, time)
"""
