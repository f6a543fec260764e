"""Naive DuckDB SQL reference implementations of the catalog queries, used for expected results in tests."""

_TABLE_STATE_CTES = """
WITH actions AS (
    SELECT table_path, version_no, a.* FROM table_file_actions a JOIN table_commits USING (commit_id)
    WHERE action_type IN ('add', 'remove')),
live AS (
    SELECT c.table_path, c.version_no, file_path, a.version_no AS added_version, size_bytes, num_records
    FROM table_commits c JOIN actions a ON a.table_path = c.table_path AND a.version_no <= c.version_no
    QUALIFY row_number() OVER (PARTITION BY c.commit_id, file_path ORDER BY a.version_no DESC) = 1
        AND action_type = 'add'),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY table_path ORDER BY version_no DESC) AS recency FROM table_commits),
current_schemas AS (
    FROM table_commits WHERE schema_fields IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_path ORDER BY version_no DESC) = 1)
"""

LAKE_CATALOGUE = f"""{_TABLE_STATE_CTES}
SELECT c.table_path, c.version_no, c.operation_name, c.committed_at, len(s.schema_fields)::INTEGER AS column_count,
    coalesce(array_to_string(s.partition_by, ','), '') AS partition_columns, count(file_path) AS file_count,
    coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes, coalesce(sum(num_records), 0)::BIGINT AS num_records
FROM ranked c LEFT JOIN live USING (table_path, version_no) LEFT JOIN current_schemas s USING (table_path)
WHERE recency = 1 AND starts_with(c.table_path, '/lake/') GROUP BY ALL
"""

CURRENT_COLUMNS = f"""{_TABLE_STATE_CTES}
SELECT table_path, ordinal::INTEGER AS ordinal, field.column_name AS column_name, field.data_type AS data_type,
    coalesce(list_contains(partition_by, field.column_name), false) AS is_partition, version_no AS schema_version
FROM (SELECT *, unnest(schema_fields) AS field, generate_subscripts(schema_fields, 1) AS ordinal FROM current_schemas)
"""

CHANGED_COLUMNS = """
WITH steps AS (
    SELECT table_path, version_no, schema_fields,
        row_number() OVER (PARTITION BY table_path ORDER BY version_no) AS step
    FROM table_commits WHERE schema_fields IS NOT NULL),
fields AS (
    SELECT table_path, step, field.column_name AS column_name, field.data_type AS data_type, true AS present
    FROM (SELECT *, unnest(schema_fields) AS field, generate_subscripts(schema_fields, 1) AS ordinal FROM steps)
    WHERE field.column_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_path, step, field.column_name ORDER BY ordinal) = 1),
compared AS (
    SELECT table_path, step, column_name, earlier.data_type AS old_type, later.data_type AS new_type,
        CASE WHEN earlier.present IS NULL THEN 'added' WHEN later.present IS NULL THEN 'dropped'
             WHEN earlier.data_type IS DISTINCT FROM later.data_type THEN 'retyped' END AS change_type
    FROM fields later FULL JOIN (SELECT * REPLACE (step + 1 AS step) FROM fields) earlier
        USING (table_path, step, column_name))
SELECT table_path, version_no, column_name, change_type, old_type, new_type
FROM compared JOIN steps USING (table_path, step) WHERE step > 1 AND change_type IS NOT NULL
"""

VERSION_STATS = f"""{_TABLE_STATE_CTES}
SELECT table_path, version_no, committed_at, operation_name,
    (SELECT count(*) FROM actions a WHERE a.commit_id = c.commit_id AND action_type = 'add') AS files_added,
    (SELECT count(*) FROM actions a WHERE a.commit_id = c.commit_id AND action_type = 'remove') AS files_removed,
    coalesce(files, 0) AS live_files, coalesce(bytes, 0)::BIGINT AS live_bytes,
    coalesce(records, 0)::BIGINT AS live_records
FROM table_commits c LEFT JOIN (
    SELECT table_path, version_no, count(*) AS files, sum(size_bytes) AS bytes, sum(num_records) AS records
    FROM live GROUP BY ALL) USING (table_path, version_no)
"""

CURRENT_FILES = f"""{_TABLE_STATE_CTES}
SELECT table_path, file_path, version_no AS current_version, added_version, size_bytes, num_records
FROM live JOIN ranked USING (table_path, version_no) WHERE recency = 1
"""

EXPIRED_FILES = f"""{_TABLE_STATE_CTES},
retained AS (FROM live JOIN ranked USING (table_path, version_no) WHERE recency <= 2),
last_adds AS (
    FROM actions WHERE action_type = 'add'
    QUALIFY row_number() OVER (PARTITION BY table_path, file_path ORDER BY version_no DESC) = 1)
SELECT table_path, file_path, version_no AS last_added_version,
    (SELECT min(r.version_no) FROM actions r
     WHERE r.table_path = a.table_path AND r.file_path = a.file_path AND r.version_no > a.version_no)
        AS removed_version,
    size_bytes
FROM last_adds a ANTI JOIN retained USING (table_path, file_path)
"""

RESTORE_PLAN = f"""{_TABLE_STATE_CTES},
versions AS (
    SELECT table_path, max(version_no) AS current_version,
        max(version_no) FILTER (committed_at <= TIMESTAMP '2023-12-01') AS target_version
    FROM table_commits GROUP BY table_path),
files AS (
    SELECT table_path, file_path, bool_or(version_no = current_version) AS live_now,
        bool_or(version_no = target_version) AS live_then,
        sum(size_bytes) FILTER (version_no = target_version) AS bytes
    FROM live JOIN versions USING (table_path) GROUP BY ALL)
SELECT table_path, current_version, target_version,
    CASE WHEN target_version IS NOT NULL THEN count(*) FILTER (live_then AND NOT live_now) END AS files_to_restore,
    CASE WHEN target_version IS NOT NULL THEN count(*) FILTER (live_now AND NOT live_then) END AS files_to_remove,
    CASE WHEN target_version IS NOT NULL THEN coalesce(sum(bytes), 0)::BIGINT END AS bytes_after
FROM versions LEFT JOIN files USING (table_path) GROUP BY table_path, current_version, target_version
"""

SMALL_FILES_BY_TABLE = f"""{_TABLE_STATE_CTES},
partitions AS (
    SELECT table_path, count(*) AS files, sum(size_bytes) AS bytes
    FROM live JOIN ranked USING (table_path, version_no) WHERE recency = 1 AND size_bytes < 4 * 1024 * 1024
    GROUP BY table_path, [level FOR level IN string_split(file_path, '/')[:-2] IF contains(level, '=')])
SELECT table_path, count(*) AS partition_count, sum(files)::BIGINT AS small_files, sum(bytes)::BIGINT AS small_bytes,
    sum(ceil(bytes / (128 * 1024 * 1024)))::BIGINT AS files_after
FROM partitions WHERE files > 1 GROUP BY table_path
"""

_LINEAGE_DISTANCE_CTES = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT source_path AS source, target_path AS target FROM lineage_edges WHERE source_path <> target_path),
ways(source, target, distance) USING KEY (source, target) AS (
    SELECT source, target, 1 FROM edges
    UNION ALL
    SELECT DISTINCT w.source, e.target, w.distance + 1 FROM ways w JOIN edges e ON e.source = w.target
    WHERE NOT EXISTS (FROM recurring.ways known WHERE known.source = w.source AND known.target = e.target))
"""

DOWNSTREAM_OF_RAW_TRANSACTIONS = f"""{_LINEAGE_DISTANCE_CTES},
reached AS (
    SELECT target AS node, distance FROM ways
    WHERE source = '/lake/shared/raw/transactions.csv' AND source <> target
    UNION ALL SELECT '/lake/shared/raw/transactions.csv', 0)
SELECT here.node AS dataset_path, here.distance, min(e.source) AS via_path
FROM reached here JOIN edges e ON e.target = here.node
    JOIN reached earlier ON earlier.node = e.source AND earlier.distance = here.distance - 1
GROUP BY ALL
"""

UPSTREAM_PAIRS = f"""{_LINEAGE_DISTANCE_CTES}
SELECT target AS dataset_path, source AS upstream_path, distance, source NOT IN (SELECT target FROM edges) AS is_root
FROM ways WHERE source <> target
"""

BUILD_STAGES = f"""{_LINEAGE_DISTANCE_CTES},
cycles AS (SELECT source FROM ways WHERE source = target),
datasets AS (
    SELECT node, CASE WHEN node IN (FROM cycles) THEN 'cycle'
        WHEN node IN (SELECT target FROM ways SEMI JOIN cycles USING (source)) THEN 'blocked'
        ELSE 'ready' END AS status
    FROM (SELECT source_path AS node FROM lineage_edges UNION SELECT target_path FROM lineage_edges)
    WHERE node IS NOT NULL),
lengths(node, length) AS (
    SELECT node, 0 FROM datasets WHERE status = 'ready'
    UNION
    SELECT target, length + 1 FROM lengths JOIN edges ON source = lengths.node
        JOIN datasets ON datasets.node = target AND status = 'ready')
SELECT node AS dataset_path, status, max(length) AS stage FROM datasets LEFT JOIN lengths USING (node) GROUP BY ALL
"""

REFRESH_PLAN = f"""{_LINEAGE_DISTANCE_CTES},
times AS (SELECT table_path, arg_max(committed_at, version_no) AS moment FROM table_commits GROUP BY table_path),
stale AS (
    SELECT target AS source FROM edges JOIN times s ON s.table_path = source JOIN times t ON t.table_path = target
    WHERE s.moment > t.moment),
reached AS (
    SELECT source AS dataset_path, 0 AS distance FROM stale
    UNION ALL SELECT target, distance FROM ways SEMI JOIN stale USING (source))
SELECT dataset_path, min(distance) AS distance, moment AS last_committed_at
FROM reached LEFT JOIN times ON table_path = dataset_path GROUP BY ALL
"""

SCHEMA_CHANGE_IMPACT = f"""{_LINEAGE_DISTANCE_CTES},
broken AS (
    SELECT table_path AS source, count(DISTINCT column_name) AS broken_columns
    FROM ({CHANGED_COLUMNS}) JOIN table_commits USING (table_path, version_no)
    WHERE change_type IN ('dropped', 'retyped') AND committed_at >= TIMESTAMP '2023-10-01' GROUP BY table_path)
SELECT source AS dataset_path, 0 AS distance, broken_columns FROM broken
UNION ALL
SELECT target, min(distance), NULL FROM ways SEMI JOIN broken USING (source)
WHERE target NOT IN (SELECT source FROM broken) GROUP BY target
"""
