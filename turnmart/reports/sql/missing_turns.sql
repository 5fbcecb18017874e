SELECT run_id, thread_id,
    lag(turn_index, 1, -1) OVER (PARTITION BY run_id, thread_id ORDER BY turn_index) + 2
        AS first_missing,
    turn_index AS last_missing, last_missing - first_missing + 1 AS missing_count
FROM daily_load
WHERE run_id NOTNULL AND thread_id NOTNULL AND turn_index >= 0
QUALIFY missing_count > 0
