WITH versions AS (
    SELECT graph_version, count(*) AS turns,
        quantile_disc(graph_latency_ms, 0.5) / 1000 AS median_latency_s, avg(cost) AS mean_cost,
        100 * list_avg(flatten(list([e.overall_success::INTEGER FOR e IN evaluations])))
            AS success_pct
    FROM ${turns}
    GROUP BY ALL
)
SELECT v.*, v.turns - base.turns AS turns_diff,
    v.median_latency_s - base.median_latency_s AS median_latency_diff,
    v.mean_cost - base.mean_cost AS mean_cost_diff,
    v.success_pct - base.success_pct AS success_pct_diff
FROM versions AS v LEFT JOIN versions AS base ON base.graph_version = 'i1.0.0'
