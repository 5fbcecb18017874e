WITH merged AS ${merged_turns}
FROM (WITH daily_load AS (FROM merged) FROM ${turn_fact})
