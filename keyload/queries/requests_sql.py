"""DuckDB reference queries that define the expected results of :mod:`keyload.queries.requests`."""

from keyload.queries.dataset_sql import (
    TABLE_VALUE_COLUMNS,
    VALUE_TYPES,
    convert,
    key_bytes_hex,
    split,
    with_owner,
)

REQUESTS = "(SELECT DISTINCT ON (file_id) * FROM load_requests)"

CHECK_LOAD_REQUESTS = f"""
    WITH targets AS (
        SELECT target_table, list(column_name) AS known, list(column_name) FILTER (key_role IS NOT NULL) AS keys,
            list(column_name) FILTER (column_type NOT IN ('int', 'bigint', 'float', 'double', 'text')) AS unsupported
        FROM target_columns GROUP BY target_table
    )
    SELECT file_id, CASE
        WHEN target_table IS NULL OR NOT contains(target_table, '.') THEN 'bad_target'
        WHEN file_text IS NULL THEN 'file_not_found'
        WHEN length(sep) != 1 THEN 'bad_separator'
        WHEN reader NOT IN ('positional', 'collapse') THEN 'unknown_reader'
        WHEN known IS NULL THEN 'unknown_table'
        WHEN coalesce(len(bound_columns), 0) = 0 THEN 'no_columns'
        WHEN list_count(bound_columns) < len(bound_columns) OR NOT list_has_all(known, bound_columns)
            THEN 'unknown_column'
        WHEN list_unique(bound_columns) < len(bound_columns) THEN 'repeated_column'
        WHEN NOT list_has_all(bound_columns, keys) THEN 'missing_key'
        WHEN list_has_any(bound_columns, unsupported) THEN 'unsupported_type'
        ELSE 'ok' END AS verdict
    FROM {REQUESTS} LEFT JOIN targets USING (target_table)
"""

REQUEST_LINES = rf"""(
    WITH files AS (
        SELECT file_id, target_table, bound_columns, reader, coalesce(sep, ',') AS separator,
            regexp_split_to_array(regexp_replace(file_text, '^\x{{FEFF}}', ''), '\r\n|\r|\n') AS lines
        FROM {REQUESTS}
        WHERE length(separator) = 1 AND coalesce(reader, 'positional') IN ('positional', 'collapse')
    )
    SELECT file_id, line_no, target_table, bound_columns,
        if(reader = 'collapse', {split("collapse", "separator")}, {split("positional", "separator")}) AS fields
    FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
    WHERE len(fields) > 0
)"""

SCAN_SEPARATOR = f"SELECT file_id, line_no, fields FROM {REQUEST_LINES}"

RUNNABLE_FILE_IDS = (
    f"(SELECT file_id FROM ({CHECK_LOAD_REQUESTS}) WHERE verdict = 'ok')"
)
CELLS = f"""(
    SELECT * FROM (
        SELECT file_id, line_no, target_table, unnest(bound_columns) AS column_name, unnest(fields) AS field_text,
            generate_subscripts(fields, 1)::int AS field_no
        FROM {REQUEST_LINES} WHERE file_id IN {RUNNABLE_FILE_IDS} AND len(fields) = len(bound_columns)
    ) JOIN target_columns USING (target_table, column_name)
)"""

BIND_COLUMNS = (
    f"SELECT file_id, line_no, column_name, column_type, field_text FROM {CELLS}"
)

# Fields that get a column prediction. The predictions themselves are not checked by this query.
DECLARED_FIELDS = f"""
    SELECT file_id, field_no, column_name AS declared_column FROM {CELLS}
    WHERE target_table = 'flow.particle' GROUP BY ALL HAVING count(*) >= 3
"""

# Cells of valid records. ``spelling`` is a canonical string representation, identical for equal values.
VALID_CELLS = f"""(
    SELECT *,
        CASE column_type WHEN 'int' THEN {convert("field_text", "int")}
                         WHEN 'bigint' THEN {convert("field_text", "bigint")} END AS whole,
        CASE column_type WHEN 'float' THEN {convert("field_text", "float")}::double
                         WHEN 'double' THEN {convert("field_text", "double")} ELSE whole END AS number,
        if(column_type = 'text', field_text, coalesce(whole::varchar, replace(if(number = 0, 0, number)::varchar,
           '-nan', 'nan'))) AS spelling
    FROM {CELLS}
    QUALIFY bool_and(spelling IS NOT NULL) OVER (PARTITION BY file_id, line_no)
)"""

RUN_LOAD_REQUESTS = f"""
    WITH cells AS MATERIALIZED {VALID_CELLS},
    keys AS (
        SELECT file_id, line_no, list(spelling ORDER BY column_name) FILTER (key_role IS NOT NULL) AS row_key
        FROM cells GROUP BY ALL HAVING count(*) FILTER (key_role = 'partition' AND spelling = '') = 0
    ),
    written AS (
        SELECT * FROM cells JOIN keys USING (file_id, line_no)
        QUALIFY row_number() OVER (
            PARTITION BY target_table, row_key, column_name ORDER BY file_id DESC, line_no DESC
        ) = 1
    ),
    sizes AS (SELECT target_table, count(DISTINCT [row_key]) AS size FROM written GROUP BY ALL)
    SELECT target_table, column_name, coalesce(size, 0) AS n_rows, count(spelling) AS n_filled,
        count(DISTINCT spelling) AS n_distinct, fsum(abs(number)) FILTER (isfinite(number)) AS abs_sum
    FROM target_columns LEFT JOIN sizes USING (target_table) LEFT JOIN written USING (target_table, column_name)
    WHERE target_table IN (SELECT target_table FROM load_requests WHERE file_id IN {RUNNABLE_FILE_IDS})
    GROUP BY ALL
"""

KEY_SOURCE_COLUMNS = {
    "int": "whole",
    "bigint": "whole",
    "float": "spelling",
    "double": "number",
    "text": "field_text",
}
KEY_PART_CASES = " ".join(
    f"WHEN '{dtype}' THEN {key_bytes_hex({column: dtype})}"
    for dtype, column in KEY_SOURCE_COLUMNS.items()
)
PARTITION_KEYS = f"""(
    SELECT file_id, line_no, list(CASE column_type {KEY_PART_CASES} END ORDER BY column_no) AS parts
    FROM cells WHERE key_role = 'partition' GROUP BY ALL HAVING count(*) FILTER (spelling = '') = 0
)"""
COMPOSITE_KEY_HEX = "array_to_string([printf('%04x', length(part) // 2) || part || '00' FOR part IN parts], '')"

# Cells that the nodes should receive. The assignment of rows to batches is unspecified.
SENT_CELLS = f"""
    WITH cells AS MATERIALIZED {VALID_CELLS}
    SELECT file_id, line_no, column_name, target_table, whole AS int_value,
        if(whole IS NULL, if(key_role IS NOT NULL AND number = 0, 0, number), NULL) AS real_value,
        if(column_type = 'text', field_text, NULL) AS text_value, token, node_name
    FROM cells JOIN {with_owner(PARTITION_KEYS, key=f"if(len(parts) = 1, parts[1], {COMPOSITE_KEY_HEX})")}
    USING (file_id, line_no)
"""

LAST_CELL_EXPRS = ", ".join(
    f"""(list({"field_text" if name == "block" else "number"} ORDER BY file_id, line_no)
        FILTER (column_name = '{name}'))[-1]::{VALUE_TYPES.get(name, "text")} AS {name}"""
    for name in TABLE_VALUE_COLUMNS
)
UPSERT_MERGE = f"""
    WITH cells AS (
        SELECT *, max(if(column_name = 'part_id', whole, NULL)) OVER record AS part_id,
            max(if(column_name = 'time', spelling, NULL)::double) OVER record AS time
        FROM {VALID_CELLS} WHERE target_table = 'flow.particle'
        WINDOW record AS (PARTITION BY file_id, line_no)
    )
    SELECT part_id, time, {", ".join(f"coalesce(new.{name}, old.{name}) AS {name}" for name in TABLE_VALUE_COLUMNS)}
    FROM particle old
    FULL JOIN (SELECT part_id, time, {LAST_CELL_EXPRS} FROM cells GROUP BY part_id, time) new USING (part_id, time)
"""
