-- The relation "stored" after one run on the relation "offered", keyed by node.
WITH
    mark AS (SELECT max(timestamp_start) AS latest FROM stored HAVING latest NOTNULL),
    taken AS (FROM offered WHERE timestamp_start > ALL (FROM mark))
FROM stored AS old
WHERE NOT EXISTS (
    FROM taken
    WHERE (run_id, thread_id, turn_index, node_name)
        IS NOT DISTINCT FROM (old.run_id, old.thread_id, old.turn_index, old.node_name)
)
UNION ALL
FROM taken
