SELECT day, graph_version, coalesce(max(query_count), 0) AS mart_turns,
    count(loaded_at) AS fact_turns,
    CASE WHEN fact_turns = 0 THEN 'emptied' WHEN mart_turns = 0 THEN 'missing' ELSE 'stale' END
        AS problem
FROM (
    SELECT (timestamp_start AT TIME ZONE 'UTC')::DATE AS day, * FROM ${merged_turns}
    UNION ALL BY NAME SELECT date AS day, * FROM ${merged_cost_mart}
)
GROUP BY day, graph_version
HAVING mart_turns <> fact_turns
