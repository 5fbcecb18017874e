SELECT loaded_at, count(*) AS rows_before, count(*) FILTER (age_us < 72 * 3600e6) AS rows_after
FROM (
    SELECT loaded_at, epoch_us(max(loaded_at) OVER ()) - epoch_us(loaded_at) AS age_us
    FROM daily_load
)
GROUP BY ALL
