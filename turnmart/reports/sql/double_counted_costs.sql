WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY run_id, thread_id, turn_index, graph_version, timestamp_start,
            graph_total_prompt_tokens, graph_total_completion_tokens,
            eval_total_prompt_tokens, eval_total_completion_tokens
    ) > 1 AS is_copy
    FROM ${turns}
    WHERE cost NOTNULL
)
SELECT day, graph_version, count(*) FILTER (NOT is_copy) AS attempts,
    count(*) FILTER (is_copy) AS redelivered_rows,
    sum(cost) AS reported_cost, sum(if(is_copy, cost, 0)) AS double_counted_cost
FROM numbered
GROUP BY ALL
