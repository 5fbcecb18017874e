WITH redelivered AS (
    SELECT field, count(DISTINCT [value]) > 1 AS differs
    FROM (SELECT COLUMNS(*)::VARCHAR FROM ${turn_fact})
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (run_id, thread_id, turn_index))))
    GROUP BY run_id, thread_id, turn_index, field
    HAVING count(*) > 1
)
SELECT field, count(*) AS redelivered_turns, count(*) FILTER (differs) AS conflicts,
    100 * avg(differs::INTEGER) AS conflict_pct
FROM redelivered
GROUP BY ALL
