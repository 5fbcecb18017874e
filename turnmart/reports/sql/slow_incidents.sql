WITH bad AS (
    SELECT floor(epoch(timestamp_start) / 3600) AS hour, count(*) AS turns,
        count(*) FILTER (total_latency_ms > 30000 OR time_to_first_token_ms > 5000) AS slow,
        max(total_latency_ms) AS worst
    FROM daily_load
    WHERE timestamp_start NOTNULL
    GROUP BY ALL
    HAVING turns >= 5 AND slow * 5 > turns
)
SELECT to_timestamp(min(hour) * 3600) AS incident_start,
    to_timestamp((max(hour) + 1) * 3600) AS incident_end,
    count(*) AS bad_hours, sum(turns)::BIGINT AS turns, sum(slow)::BIGINT AS slow_turns,
    max(worst) AS worst_latency_ms
FROM (SELECT *, hour - row_number() OVER (ORDER BY hour) AS incident FROM bad)
GROUP BY incident
