-- Staged rows once each turn's last load in the next delivery has replaced its older rows.
FROM (
    SELECT *, 0 AS delivery FROM daily_load
    UNION ALL BY NAME SELECT *, 1 AS delivery, loaded_at AS reloaded_at FROM next_load
)
QUALIFY rank() OVER (
    PARTITION BY run_id, thread_id, turn_index ORDER BY delivery DESC, reloaded_at DESC
) = 1
