-- Each evaluator's one vote on each fully named node of a turn.
SELECT (run_id, thread_id, turn_index, node_name) AS item, evaluator_name,
    bool_and(overall_success) AS passed
FROM ${evaluations}
WHERE COLUMNS('^(run_id|thread_id|turn_index|node_name|evaluator_name|overall_success)$') NOTNULL
GROUP BY ALL
