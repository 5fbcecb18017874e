SELECT day, graph_version, count(*) AS turns, count(*) FILTER (most > 0) AS evaluated_turns,
    100 * evaluated_turns / turns AS coverage_pct
FROM (
    SELECT *, max(len(evaluations)) OVER (PARTITION BY run_id, thread_id, turn_index) AS most
    FROM ${turns}
)
GROUP BY day, graph_version
