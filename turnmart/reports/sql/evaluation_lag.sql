WITH lags AS (
    SELECT evaluator_name,
        (evaluation_date - (timestamp_start AT TIME ZONE 'UTC')::DATE)::INTEGER AS lag_days
    FROM ${evaluations}
)
SELECT evaluator_name, lag_days, count(*) AS evaluations,
    100 * max(share) FILTER (lag_days NOTNULL) AS cumulative_pct
FROM (
    SELECT *,
        cume_dist() OVER (PARTITION BY evaluator_name, lag_days ISNULL ORDER BY lag_days) AS share
    FROM lags
)
GROUP BY ALL
