SELECT day, graph_version,
    row_number() OVER (
        PARTITION BY day, graph_version ORDER BY slowest DESC, run_id, thread_id, turn_index
    )::INTEGER AS place,
    run_id, thread_id, turn_index + 1 AS turn_index, slowest AS total_latency_ms
FROM (
    SELECT day, graph_version, run_id, thread_id, turn_index, max(total_latency_ms) AS slowest
    FROM ${turns}
    WHERE day NOTNULL AND total_latency_ms NOTNULL
    GROUP BY ALL
)
QUALIFY place <= 10
