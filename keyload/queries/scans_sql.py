"""DuckDB reference queries that define the expected results of :mod:`keyload.queries.scans`."""

from keyload.queries.dataset_sql import (
    BULK_FIELDS,
    BULK_LINES,
    BULK_RECORDS,
    DUMP_COLUMNS,
    DUMP_TYPES,
    MOTION_COLUMNS,
    ONLINE_LINES,
    convert,
    with_converted_fields,
    split,
    with_fields,
)

TRACER_TYPES = {
    "part_id": "bigint",
    "label": "text",
    "diameter": "float",
    "density": "float",
}
FULL_WIDTH_DUMP_LINES = f"(SELECT * FROM {with_converted_fields(BULK_FIELDS, DUMP_TYPES)} WHERE len(fields) = 11)"
FULL_WIDTH_TRACER_LINES = f"""(
    SELECT * FROM {with_converted_fields(with_fields("tracer_lines", "positional", "|"), TRACER_TYPES)} WHERE len(fields) = 8
)"""

SCAN_POSITIONAL = f"SELECT file_id, line_no, fields, len(fields)::int AS n_fields FROM {BULK_FIELDS} WHERE n_fields > 0"

SCAN_COLLAPSE = f"""
    SELECT file_id, line_no, {split("collapse", "' '")} AS fields, len(fields)::int AS n_fields
    FROM padded_lines WHERE n_fields > 0
"""

SCAN_PLAIN_FILES = rf"""
    WITH placed AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY line_no) AS place FROM particle_lines),
    unmarked AS (SELECT * REPLACE (if(place = 1, regexp_replace(line, '^\x{{FEFF}}', ''), line) AS line) FROM placed)
    SELECT file_id, place AS line_in_file, fields,
        first(len(fields)::int) OVER (PARTITION BY file_id ORDER BY place) AS file_width
    FROM {with_fields("unmarked", "collapse")} QUALIFY len(fields) > 0
"""

PROBE_FIELD_COUNT = f"""
    WITH widths AS (SELECT file_id, line_no, len({split("collapse")})::int AS width FROM particle_lines)
    SELECT file_id, n_fields,
        count(*) FILTER (width BETWEEN 1 AND n_fields - 1) AS n_narrower, count(*) FILTER (width > n_fields) AS n_wider
    FROM (SELECT *, arg_min(width, line_no) OVER (PARTITION BY file_id) AS n_fields FROM widths)
    GROUP BY ALL
"""

READER_DISAGREEMENT = f"""
    SELECT file_id, line_no, list_position(bulk.fields, '')::int AS first_empty_field,
        bulk.verdict AS positional_verdict, online.verdict AS collapse_verdict
    FROM {BULK_LINES} bulk JOIN {ONLINE_LINES} online USING (file_id, line_no)
    WHERE bulk.fields != online.fields
"""

COLUMN_PROFILE = f"WITH lines AS MATERIALIZED {FULL_WIDTH_DUMP_LINES}" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, count({name}) AS n_values, count(*) - count({name}) AS n_bad,
        count(*) FILTER (NOT isfinite({name}::double)) AS n_non_finite, count(DISTINCT {name}) AS n_distinct,
        min(if({name} = 0, 0, {name})::double) FILTER (isfinite({name}::double)) AS min_value,
        max(if({name} = 0, 0, {name})::double) FILTER (isfinite({name}::double)) AS max_value
    FROM lines
    """ for name in DUMP_TYPES
)

INFER_FIELD_TYPES = f"""
    WITH lines AS (SELECT fields, len(fields) AS width FROM {BULK_FIELDS} WHERE width > 0),
    cells AS (
        SELECT unnest(fields) AS text, generate_subscripts(fields, 1)::int AS field_no FROM lines
        WHERE width = (SELECT width FROM lines GROUP BY width ORDER BY count(*) DESC, width DESC LIMIT 1)
    ),
    counts AS (
        SELECT field_no, count(*) AS n_values, count({convert("text", "int")}) AS n_int,
            count({convert("text", "bigint")}) AS n_bigint, count({convert("text", "double")}) AS n_double
        FROM cells GROUP BY field_no
    )
    SELECT DISTINCT ON (field_no) field_no, column_type, n_values, n_values - n_converted AS n_failing
    FROM (
        SELECT field_no, n_values, unnest([1, 2, 3, 4]) AS preference,
            unnest(['int', 'bigint', 'double', 'text']) AS column_type,
            unnest([n_int, n_bigint, n_double, n_values]) AS n_converted
        FROM counts
    )
    WHERE n_converted >= n_values * 0.995::double ORDER BY field_no, preference
"""

CAST_INT = f"SELECT file_id, line_no, part_id, par_type, subdom, family FROM {FULL_WIDTH_DUMP_LINES}"

CAST_DOUBLE = f"SELECT file_id, line_no, time, {', '.join(MOTION_COLUMNS)} FROM {FULL_WIDTH_DUMP_LINES}"

CAST_FLOAT = (
    f"SELECT file_id, line_no, diameter, density FROM {FULL_WIDTH_TRACER_LINES}"
)

CAST_TEXT = f"SELECT file_id, line_no, label, strlen(label)::int AS n_bytes FROM {FULL_WIDTH_TRACER_LINES}"

CAST_TO_SCHEMA = f"SELECT file_id, line_no, {DUMP_COLUMNS} FROM {BULK_RECORDS}"
