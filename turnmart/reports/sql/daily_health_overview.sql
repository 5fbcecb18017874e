SELECT day, graph_version, count(slow) AS turns, count(execution_path) AS evaluations,
    100 * avg(slow::INTEGER) AS slow_pct, sum(cost) AS total_daily_cost,
    100 * avg(overall_success::INTEGER) AS success_pct, 100 * avg(is_safe::INTEGER) AS safety_pct
FROM (
    SELECT day, graph_version, (total_latency_ms > 30000) IS TRUE AS slow, cost FROM ${turns}
    UNION ALL BY NAME
    SELECT evaluation_date AS day, * FROM ${evaluations} WHERE starts_with(graph_version, 'i1')
)
GROUP BY ALL
