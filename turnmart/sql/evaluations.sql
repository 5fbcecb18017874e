-- One row per evaluation, with its turn's key, its own UTC day and its node's path.
SELECT
    *,
    (timestamp AT TIME ZONE 'UTC')::DATE AS evaluation_date,
    coalesce(path, 'Other') AS execution_path
FROM (
    SELECT run_id, thread_id, turn_index, timestamp_start, graph_version,
        unnest(evaluations, recursive := true)
    FROM daily_load
)
LEFT JOIN (
    VALUES
        ('generate_answer_with_rag', 'RAG Path'),
        ('generate_simple_response', 'Simple Response Path'),
        ('router', 'Router')
) AS paths (node_name, path) USING (node_name)
