"""DuckDB reference queries that define the expected results of :mod:`keyload.queries.placement`."""

from keyload.queries.dataset_sql import (
    CURRENT_RING,
    MOTION_COLUMNS,
    ONLINE_RECORDS,
    PLANNED_RING,
    TABLE_COLUMNS,
    TABLE_VALUE_COLUMNS,
    with_owner,
    with_token,
)

PARTICLE_SIZES = "(SELECT part_id, count(*) AS n_rows FROM particle GROUP BY part_id)"

PARTITION_TOKEN = f"""
    WITH by_particle AS {with_token("particle", {"part_id": "bigint"}, "token_particle")},
    by_subdom AS {with_token("by_particle", {"subdom": "int"}, "token_subdom")},
    by_time AS {with_token("by_subdom", {"time": "double"}, "token_time")},
    by_block AS {with_token("by_time", {"block": "text"}, "token_block")}
    SELECT part_id, time, token_particle, token_subdom, token_time, token_block, token_composite
    FROM {with_token("by_block", {"block": "text", "part_id": "bigint"}, "token_composite")}
"""

CLUSTER_SORT = f"""
    SELECT {TABLE_COLUMNS}, token, row_number() OVER (ORDER BY token, part_id, time) AS row_no,
        row_number() OVER (PARTITION BY part_id ORDER BY time) AS row_in_partition
    FROM {with_token("particle")}
"""

BUCKET_WIDE_PARTITIONS = f"""
    WITH buckets AS (
        SELECT {TABLE_COLUMNS}, ((row_number() OVER (PARTITION BY part_id ORDER BY time) - 1) // 128)::int AS bucket_no
        FROM particle
    )
    SELECT * FROM {with_token("buckets", {"part_id": "bigint", "bucket_no": "int"})}
"""

SAMPLE_BY_TOKEN = f"SELECT {TABLE_COLUMNS}, token FROM {with_token('particle')} WHERE token < {-(2**62)}"

ROUTE_BY_TOKEN = (
    f"SELECT part_id, time, token, ring_token, node_name FROM {with_owner('particle')}"
)

ROUTE_TO_REPLICAS = f"""
    WITH replicas AS (
        SELECT here.ring_token, ahead.node_name, row_number() OVER (
            PARTITION BY here.ring_token ORDER BY min((ahead.ring_token < here.ring_token, ahead.ring_token))
        )::int AS replica_no
        FROM {CURRENT_RING} here, {CURRENT_RING} ahead GROUP BY here.ring_token, ahead.node_name
    )
    SELECT part_id, replica_no, replicas.node_name, n_rows
    FROM {with_owner(PARTICLE_SIZES)} JOIN replicas USING (ring_token) WHERE replica_no <= 3
"""

RING_CHANGE_MOVES = f"""
    SELECT old.node_name AS from_node, new.node_name AS to_node, count(*) AS n_particles,
        sum(old.n_rows)::bigint AS n_rows
    FROM {with_owner(PARTICLE_SIZES)} old JOIN {with_owner(PARTICLE_SIZES, PLANNED_RING)} new USING (part_id)
    WHERE from_node != to_node GROUP BY ALL
"""

NODE_LOAD_REPORT = f"""
    WITH ranges AS (
        SELECT node_name, ring_token::hugeint - coalesce(
            lag(ring_token) OVER (ORDER BY ring_token), max(ring_token) OVER () - {2**64}
        ) AS width FROM {CURRENT_RING}
    ),
    nodes AS (SELECT node_name, count(*) AS n_ranges, sum(width) / {2**64} AS ring_share FROM ranges GROUP BY ALL)
    SELECT node_name, n_ranges, ring_share, count(part_id) AS n_writes,
        count(DISTINCT (part_id, time)) FILTER (part_id IS NOT NULL) AS n_rows, count(DISTINCT part_id) AS n_particles
    FROM nodes LEFT JOIN {with_owner(f"(SELECT part_id, time FROM {ONLINE_RECORDS})")} USING (node_name)
    GROUP BY ALL
"""

PARTITION_SIZE_REPORT = f"""
    SELECT part_id, count(*) AS n_rows, min(time) AS first_time, max(time) AS last_time,
        {" + ".join(f"count({name})" for name in TABLE_VALUE_COLUMNS)} AS n_cells,
        8 + 8 * (count(*) + {" + ".join(f"count({name})" for name in MOTION_COLUMNS)})
            + 4 * (count(family) + count(par_type) + count(subdom))
            + coalesce(sum(strlen(block)), 0)::bigint AS n_bytes,
        count(*) / (SELECT count(*) FROM particle) AS row_share
    FROM particle GROUP BY part_id
"""

BALANCED_TOKEN_SPLITS = f"""
    SELECT split_no, min(token) AS first_token, max(token) AS last_token, count(DISTINCT part_id) AS n_particles,
        count(*) AS n_rows
    FROM (
        SELECT *, (16 * (rank() OVER (ORDER BY token) - 1) // count(*) OVER ())::int AS split_no
        FROM {with_token("(SELECT part_id FROM particle)")}
    ) GROUP BY split_no
"""

SPLIT_TOKEN_RANGES = f"""
    WITH RECURSIVE sizes AS MATERIALIZED {with_token(PARTICLE_SIZES)},
    ranges (low, high, depth, n_rows, n_particles, n_tokens) AS (
        SELECT ({-(2**63)})::hugeint, {2**63 - 1}::hugeint, 0, coalesce(sum(n_rows), 0), count(*), count(DISTINCT token)
        FROM sizes
        UNION ALL
        SELECT low, high, depth, coalesce(sum(n_rows), 0), count(token), count(DISTINCT token)
        FROM (
            SELECT unnest([low, middle + 1]) AS low, unnest([middle, high]) AS high, depth + 1 AS depth
            FROM (SELECT *, low + (high - low) // 2 AS middle FROM ranges)
            WHERE 64 * n_rows > (SELECT count(*) FROM particle) AND n_tokens > 1
        ) LEFT JOIN sizes ON token BETWEEN low AND high
        GROUP BY low, high, depth
    )
    SELECT low::bigint AS first_token, high::bigint AS last_token, depth, n_rows::bigint AS n_rows, n_particles
    FROM ranges WHERE 64 * n_rows <= (SELECT count(*) FROM particle) OR n_tokens <= 1
"""
