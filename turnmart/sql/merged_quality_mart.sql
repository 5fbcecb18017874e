-- The quality mart after the next delivery.
WITH
    old AS (WITH judged AS ${evaluations} FROM ${quality_mart}),
    fresh AS (WITH judged AS ${merged_evaluations} FROM ${quality_mart}),
    latest AS (SELECT coalesce(max(evaluation_date), 'epoch') FROM old),
    recent AS (FROM fresh WHERE evaluation_date + 1 >= (FROM latest))
SELECT DISTINCT ON (evaluation_date, graph_version, execution_path, evaluator_name) * EXCLUDE (age)
FROM (SELECT *, 0 AS age FROM recent UNION ALL SELECT *, 1 FROM old)
ORDER BY age
