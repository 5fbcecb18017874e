WITH
    priced AS (
        SELECT *, date_trunc('month', day)::DATE AS month FROM ${turns} WHERE cost NOTNULL
    ),
    grains (grain, month_start, graph_version, answering, judging) AS (
        SELECT 'month_version', month, graph_version, graph_cost, eval_cost FROM priced
        UNION ALL SELECT 'month', month, NULL, graph_cost, eval_cost FROM priced
        UNION ALL SELECT 'version', NULL, graph_version, graph_cost, eval_cost FROM priced
        UNION ALL SELECT 'total', NULL, NULL, graph_cost, eval_cost FROM priced
    )
SELECT grain, month_start, graph_version, count(*) AS priced_turns,
    sum(answering) AS graph_cost, sum(judging) AS eval_cost, sum(answering + judging) AS total_cost
FROM grains
GROUP BY ALL
