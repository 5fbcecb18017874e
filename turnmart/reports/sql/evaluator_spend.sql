SELECT graph_version, node_name, evaluator_name,
    count(*) AS evaluations, count(*) FILTER (NOT overall_success) AS failures,
    sum(prompt_tokens)::BIGINT AS prompt_tokens,
    sum(completion_tokens)::BIGINT AS completion_tokens,
    sum(prompt_tokens * eval_prompt_price + completion_tokens * eval_completion_price) / 1e6
        AS eval_cost,
    eval_cost / nullif(failures, 0) AS cost_per_failure
FROM ${evaluations} LEFT JOIN token_prices USING (graph_version)
GROUP BY graph_version, node_name, evaluator_name
