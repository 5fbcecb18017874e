SELECT date_trunc('week', day)::DATE AS week_start, graph_version,
    count(*) AS judged_turns, count(*) FILTER (passed) AS passed_turns,
    sum(cost) AS total_cost, sum(if(passed, 0, cost)) AS failed_cost,
    total_cost / nullif(passed_turns, 0) AS cost_per_pass
FROM ${turns}
WHERE passed NOTNULL AND cost NOTNULL
GROUP BY week_start, graph_version
