"""The expected results of :mod:`keyload.queries.edits`, in DuckDB SQL."""

from keyload.queries.dataset_sql import (
    DUMP_COLUMNS,
    DUMP_TYPES,
    KEY_TYPES,
    ONLINE_LINES,
    ONLINE_RECORDS,
    PADDED_RECORDS,
    TABLE_COLUMNS,
    TABLE_VALUE_COLUMNS,
    with_verdict,
    latest_per_key,
    upsert_into_stored,
    valid,
    with_fields,
    with_token,
)


def _valid_deletes(scope: str, types: dict[str, str]) -> str:
    return valid(
        with_verdict(
            with_fields(f"(FROM delete_lines WHERE key_scope = '{scope}')", "collapse"),
            types,
        )
    )


UPDATE_TYPES = {"block": "text", "subdom": "int", **KEY_TYPES}
UPDATES = valid(with_verdict(with_fields("update_lines", "collapse"), UPDATE_TYPES))
ROW_DELETES = _valid_deletes("row", KEY_TYPES)
PARTITION_DELETES = _valid_deletes("partition", {"part_id": "bigint"})


def _match_deletes(keys: str) -> str:
    """Return a subquery that joins ``keys`` to the row and partition deletes, with one row per match."""
    return f"""(
        SELECT part_id, time, file_id, line_no FROM {keys} JOIN {ROW_DELETES} USING (part_id, time)
        UNION ALL
        SELECT part_id, time, file_id, line_no FROM {keys} JOIN {PARTITION_DELETES} USING (part_id)
    )"""


UPDATE_BY_KEY = f"SELECT * FROM {upsert_into_stored(UPDATES, UPDATE_TYPES)}"

DELETE_BY_KEY = f"SELECT {TABLE_COLUMNS} FROM particle ANTI JOIN {_match_deletes('particle')} USING (part_id, time)"

PREVIEW_DELETES = f"""
    SELECT {TABLE_COLUMNS}, n_matches, first[1] AS file_id, first[2] AS line_no
    FROM particle JOIN (
        SELECT part_id, time, count(*) AS n_matches, min([file_id, line_no]) AS first
        FROM {_match_deletes("particle")} GROUP BY ALL
    ) USING (part_id, time)
"""

# Valid records never contain nulls, so a column's latest write is its last non-null value.
LAST_VALUE_EXPRS = ", ".join(
    f"(list({name} ORDER BY step) FILTER ({name} IS NOT NULL))[-1] AS {name}"
    for name in TABLE_VALUE_COLUMNS
)


def _replay_mutations(inserts: str) -> str:
    """Return a subquery that applies ``inserts``, the updates and the deletes to the stored table in file order."""
    return f"""(
        WITH writes AS MATERIALIZED (
            SELECT {TABLE_COLUMNS}, []::bigint[] AS step FROM particle
            UNION ALL BY NAME SELECT {DUMP_COLUMNS}, [file_id, line_no, 1] AS step FROM {inserts}
            UNION ALL BY NAME SELECT {", ".join(UPDATE_TYPES)}, [file_id, line_no, 2] AS step FROM {UPDATES}
        ),
        deletes AS (
            SELECT part_id, time, max([file_id, line_no, 3]) AS deleted_at
            FROM {_match_deletes("(SELECT DISTINCT part_id, time FROM writes)")} GROUP BY ALL
        )
        SELECT part_id, time, {LAST_VALUE_EXPRS}
        FROM writes LEFT JOIN deletes USING (part_id, time)
        WHERE deleted_at IS NULL OR step > deleted_at
        GROUP BY part_id, time
    )"""


APPLY_MUTATION_LOG = f"SELECT * FROM {_replay_mutations(ONLINE_RECORDS)}"

ERROR_FREE_FILE_RECORDS = f"(FROM {ONLINE_RECORDS} WHERE file_id NOT IN (SELECT file_id FROM {ONLINE_LINES} WHERE is_rejected))"
BACK_OUT_FILES = f"""
    SELECT part_id, time, {", ".join(f"new.{name}" for name in TABLE_VALUE_COLUMNS)},
        if(new.part_id IS NULL, 'delete', 'restore') AS action, last.file_id AS withdrawn_file_id
    FROM {upsert_into_stored(ONLINE_RECORDS, DUMP_TYPES)} old
    LEFT JOIN {upsert_into_stored(ERROR_FREE_FILE_RECORDS, DUMP_TYPES)} new USING (part_id, time)
    JOIN {latest_per_key(ONLINE_RECORDS)} last USING (part_id, time)
    WHERE new.part_id IS NULL OR {" OR ".join(f"old.{name} IS DISTINCT FROM new.{name}" for name in TABLE_VALUE_COLUMNS)}
"""

COMPACT_TABLE = f"SELECT * FROM {with_token(_replay_mutations(PADDED_RECORDS))}"

CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(change_kind != 'update' OR old.{name} IS DISTINCT FROM new.{name}, '{name}', NULL)"
    for name in TABLE_VALUE_COLUMNS
)
VERSION_DIFF = f"""
    SELECT part_id, time,
        CASE WHEN old.part_id IS NULL THEN 'insert' WHEN new.part_id IS NULL THEN 'delete' ELSE 'update' END
            AS change_kind,
        list_filter([{CHANGED_COLUMN_EXPRS}], lambda name: name IS NOT NULL) AS changed_columns
    FROM particle old FULL JOIN {_replay_mutations(f"(FROM {PADDED_RECORDS} WHERE false)")} new USING (part_id, time)
    WHERE len(changed_columns) > 0
"""
