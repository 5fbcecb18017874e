WITH
    listed AS (FROM daily_load WHERE loaded_at = (SELECT max(loaded_at) FROM daily_load)),
    remaining AS (FROM daily_load ANTI JOIN listed USING (thread_id)),
    earlier AS ${covered_rows},
    later AS (WITH daily_load AS (FROM remaining) FROM ${covered_rows})
SELECT earlier.table_name, earlier.day, earlier.rows_covered AS covered_before,
    coalesce(later.rows_covered, 0) AS covered_after
FROM earlier LEFT JOIN later
    ON earlier.table_name = later.table_name AND earlier.day IS NOT DISTINCT FROM later.day
