-- The cost mart over staging.
SELECT day AS date, graph_version,
    avg(cost) AS avg_cost_per_query, sum(cost) AS total_daily_cost, count(*) AS query_count
FROM ${turns}
GROUP BY ALL
