SELECT day, graph_version, count(*) AS turns,
    sum(graph_total_prompt_tokens)::BIGINT AS graph_prompt_sum,
    avg(graph_total_prompt_tokens) AS graph_prompt_mean,
    sum(graph_total_completion_tokens)::BIGINT AS graph_completion_sum,
    avg(graph_total_completion_tokens) AS graph_completion_mean,
    sum(eval_total_prompt_tokens)::BIGINT AS eval_prompt_sum,
    avg(eval_total_prompt_tokens) AS eval_prompt_mean,
    sum(eval_total_completion_tokens)::BIGINT AS eval_completion_sum,
    avg(eval_total_completion_tokens) AS eval_completion_mean
FROM ${turns}
GROUP BY ALL
