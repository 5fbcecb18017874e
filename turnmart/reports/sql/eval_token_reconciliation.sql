SELECT run_id, thread_id, turn_index + 1 AS turn_index, timestamp_start,
    eval_total_prompt_tokens AS reported_prompt,
    coalesce(list_sum([e.prompt_tokens FOR e IN evaluations]), 0)::BIGINT AS summed_prompt,
    eval_total_completion_tokens AS reported_completion,
    coalesce(list_sum([e.completion_tokens FOR e IN evaluations]), 0)::BIGINT AS summed_completion,
    CASE
        WHEN reported_prompt <> summed_prompt OR reported_completion <> summed_completion
            THEN 'mismatch'
        WHEN reported_prompt ISNULL OR reported_completion ISNULL THEN 'unreported'
    END AS problem
FROM daily_load
WHERE problem NOTNULL
