-- The cost mart after the next delivery.
WITH
    old AS ${cost_mart},
    merged AS ${merged_turns},
    fresh AS (WITH daily_load AS (FROM merged) FROM ${cost_mart}),
    recent AS (FROM fresh WHERE date + 3 >= (SELECT coalesce(max(date), 'epoch') FROM old))
SELECT DISTINCT ON (date, graph_version) * EXCLUDE (age)
FROM (SELECT *, 0 AS age FROM recent UNION ALL SELECT *, 1 FROM old)
ORDER BY age
