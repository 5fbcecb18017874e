SELECT thread_id, count(*) AS turns, count(DISTINCT run_id) AS runs,
    count(DISTINCT day) AS active_days,
    min(timestamp_start) AS first_start, max(timestamp_start) AS last_start,
    last(graph_version ORDER BY timestamp_start, graph_version)
        FILTER (timestamp_start NOTNULL AND graph_version NOTNULL) AS last_version,
    count(*) FILTER (NOT passed) AS failed_turns, sum(cost) AS total_cost
FROM ${turns}
WHERE thread_id NOTNULL
GROUP BY ALL
