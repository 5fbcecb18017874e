WITH
    marked AS (
        SELECT loaded_at, timestamp_start, (run_id, thread_id, turn_index) AS turn,
            min(loaded_at) OVER (PARTITION BY run_id, thread_id, turn_index) AS first_load,
            max(timestamp_start) OVER (
                ORDER BY loaded_at GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
            ) AS mark
        FROM daily_load
    ),
    offers AS (
        SELECT loaded_at, mark, turn, first_load, count(*) AS offered,
            count(*) FILTER (mark NOTNULL AND (timestamp_start > mark) IS NOT TRUE) AS skipped,
            max(epoch_us(loaded_at) - epoch_us(timestamp_start)) / 1e6 AS delay_s
        FROM marked
        GROUP BY ALL
    )
SELECT loaded_at, sum(offered)::BIGINT AS rows_loaded, mark, sum(skipped)::BIGINT AS rows_skipped,
    count(*) FILTER (first_load = loaded_at AND skipped = offered) AS new_turns_skipped,
    max(delay_s) AS max_delay_s
FROM offers
GROUP BY ALL
