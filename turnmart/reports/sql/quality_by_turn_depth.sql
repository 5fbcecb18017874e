SELECT graph_version, least(turn_index + 1, 20) AS turn_depth, count(*) AS turns,
    count(passed) AS judged_turns, count(*) FILTER (passed) AS passed_turns,
    100 * avg(passed::INTEGER) AS pass_pct,
    avg(graph_total_prompt_tokens) AS mean_prompt_tokens,
    avg(graph_latency_ms / 1000) AS mean_latency_s
FROM ${turns}
WHERE turn_index NOTNULL
GROUP BY ALL
