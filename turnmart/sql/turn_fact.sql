-- The turn fact over staging.
SELECT COLUMNS(lambda c: c NOT IN ('retrieved_docs', 'evaluations', 'loaded_at', 'client_region'))
FROM (SELECT * REPLACE (turn_index + 1 AS turn_index) FROM daily_load)
