-- Staged rows with their UTC day, cost, verdict, answer path, best score and plain question.
SELECT
    *,
    (timestamp_start AT TIME ZONE 'UTC')::DATE AS day,
    (graph_total_prompt_tokens * graph_prompt_price
        + graph_total_completion_tokens * graph_completion_price) / 1e6 AS graph_cost,
    (eval_total_prompt_tokens * eval_prompt_price
        + eval_total_completion_tokens * eval_completion_price) / 1e6 AS eval_cost,
    graph_cost + eval_cost AS cost,
    list_bool_and([e.overall_success FOR e IN evaluations]) AS passed,
    [e.node_name FOR e IN evaluations] AS nodes,
    CASE
        WHEN list_contains(nodes, 'generate_answer_with_rag') THEN 'RAG Path'
        WHEN list_contains(nodes, 'generate_simple_response') THEN 'Simple Response Path'
        ELSE 'Other'
    END AS answer_path,
    list_max([d.score FOR d IN retrieved_docs]) AS top_score,
    nullif(trim(regexp_replace(lower(query), '[ \t\r\n]+', ' ', 'g'), ' '), '') AS question
FROM daily_load LEFT JOIN token_prices USING (graph_version)
