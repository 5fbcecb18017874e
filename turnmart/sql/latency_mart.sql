-- The latency mart over staging, with exact percentiles.
SELECT day AS conversation_date, graph_version,
    count(*) AS total_conversations,
    count(DISTINCT thread_id) AS unique_threads,
    quantile_disc(graph_latency_ms, 0.5) / 1000 AS graph_latency_p50,
    quantile_disc(graph_latency_ms, 0.9) / 1000 AS graph_latency_p90,
    quantile_disc(graph_latency_ms, 0.99) / 1000 AS graph_latency_p99,
    quantile_disc(time_to_first_token_ms, 0.5) / 1000 AS ttft_p50,
    quantile_disc(time_to_first_token_ms, 0.9) / 1000 AS ttft_p90,
    quantile_disc(time_to_first_token_ms, 0.99) / 1000 AS ttft_p99,
    count(*) FILTER (total_latency_ms > 30000) AS slow_responses_count,
    count(*) FILTER (time_to_first_token_ms > 5000) AS slow_ttft_count
FROM ${turns}
GROUP BY ALL
