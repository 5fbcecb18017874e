-- Staging as the turn fact sees it after the next delivery.
WITH stored AS (FROM daily_load), offered AS (FROM next_load)
FROM ${merged_by_turn}
