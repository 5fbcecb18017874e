WITH merged AS ${backfilled_turns}
FROM (WITH daily_load AS (FROM merged) FROM ${fresh_inventory})
