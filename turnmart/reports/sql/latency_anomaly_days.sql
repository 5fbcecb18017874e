WITH
    days AS (
        SELECT day, graph_version, count(*) AS turns,
            quantile_disc(graph_latency_ms, 0.5) AS median_ms
        FROM ${turns}
        WHERE day NOTNULL AND graph_latency_ms NOTNULL
        GROUP BY ALL
    ),
    histories AS (
        SELECT *, list(median_ms) OVER (
            PARTITION BY graph_version ORDER BY day
            RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS history
        FROM days
    ),
    baselines AS (
        SELECT *, (len(history) + 1) // 2 AS middle,
            if(len(history) >= 7, list_sort(history)[middle], NULL) AS baseline_ms
        FROM histories
    )
SELECT day, graph_version, turns, median_ms, baseline_ms,
    list_sort([abs(ms - baseline_ms) FOR ms IN history])[middle] AS spread_ms,
    median_ms > baseline_ms + 5 * spread_ms AS is_anomaly
FROM baselines
