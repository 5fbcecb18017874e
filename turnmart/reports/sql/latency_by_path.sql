SELECT graph_version, answer_path, count(*) AS turns,
    avg(time_to_first_token_ms) / 1000 AS first_token_s,
    avg(graph_latency_ms - time_to_first_token_ms) / 1000 AS generation_s,
    avg(evaluation_latency_ms) / 1000 AS evaluation_s,
    avg(total_latency_ms - graph_latency_ms - evaluation_latency_ms) / 1000 AS overhead_s,
    avg(total_latency_ms) / 1000 AS total_s
FROM ${turns}
WHERE COLUMNS('_ms$') NOTNULL
GROUP BY ALL
