WITH timed AS (FROM ${turns} WHERE day NOTNULL AND graph_latency_ms NOTNULL)
SELECT ending.day, ending.graph_version, count(*) AS window_turns,
    quantile_disc(graph_latency_ms, 0.5) / 1000 AS p50_s,
    quantile_disc(graph_latency_ms, 0.9) / 1000 AS p90_s,
    quantile_disc(graph_latency_ms, 0.99) / 1000 AS p99_s
FROM (SELECT DISTINCT day, graph_version FROM timed) AS ending
JOIN timed
    ON timed.graph_version IS NOT DISTINCT FROM ending.graph_version
    AND timed.day BETWEEN ending.day - 6 AND ending.day
GROUP BY ALL
