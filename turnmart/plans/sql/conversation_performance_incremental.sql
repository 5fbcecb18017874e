WITH
    old AS ${latency_mart},
    merged AS ${merged_turns},
    fresh AS (WITH daily_load AS (FROM merged) FROM ${latency_mart}),
    latest AS (SELECT coalesce(max(conversation_date), 'epoch') FROM old),
    recent AS (FROM fresh WHERE conversation_date + 3 >= (FROM latest))
SELECT DISTINCT ON (conversation_date, graph_version) * EXCLUDE (age)
FROM (SELECT *, 0 AS age FROM recent UNION ALL SELECT *, 1 FROM old)
ORDER BY age
