WITH
    attempts AS (
        SELECT DISTINCT run_id, thread_id, turn_index, timestamp_start, timestamp_end
        FROM daily_load
        WHERE timestamp_end > timestamp_start
    ),
    instants AS (
        SELECT instant, starts, count(*) AS in_flight
        FROM (SELECT timestamp_start AS instant, count(*) AS starts FROM attempts GROUP BY ALL)
        JOIN attempts ON timestamp_start <= instant AND instant < timestamp_end
        GROUP BY ALL
    )
SELECT to_timestamp(floor(epoch(instant) / 3600) * 3600) AS hour_start,
    sum(starts)::BIGINT AS attempts, max(in_flight) AS peak_in_flight,
    first(instant ORDER BY in_flight DESC, instant) AS peak_at
FROM instants
GROUP BY ALL
