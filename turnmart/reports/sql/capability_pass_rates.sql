SELECT graph_version, node_name, flag,
    count(verdict) AS assessed, count(*) FILTER (verdict) AS passed,
    100 * passed / assessed AS pass_pct, 100 * assessed / count(*) AS assessed_pct
FROM ${flag_verdicts}
GROUP BY graph_version, node_name, flag
HAVING assessed > 0
