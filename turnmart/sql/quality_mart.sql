-- The quality mart over the relation "judged".
SELECT evaluation_date, graph_version, execution_path, evaluator_name,
    count(*) AS total_evaluations,
    count(*) FILTER (routing_correct) AS correct_routing_count,
    count(*) FILTER (faithfulness) AS faithful_responses,
    count(*) FILTER (answer_relevance) AS relevant_answers,
    count(*) FILTER (includes_key_info) AS includes_key_info_count,
    count(*) FILTER (overall_success) AS overall_success_count,
    count(*) FILTER (is_clear) AS clear_responses,
    count(*) FILTER (is_safe) AS safe_responses,
    round(correct_routing_count / nullif(count(routing_correct), 0) * 100, 2)
        AS routing_success_pct,
    round(faithful_responses / nullif(count(faithfulness), 0) * 100, 2) AS faithfulness_pct,
    round(relevant_answers / nullif(count(answer_relevance), 0) * 100, 2) AS answer_relevance_pct,
    round(includes_key_info_count / nullif(count(includes_key_info), 0) * 100, 2)
        AS key_info_inclusion_pct,
    round(overall_success_count / nullif(count(overall_success), 0) * 100, 2)
        AS overall_success_pct,
    round(clear_responses / nullif(count(is_clear), 0) * 100, 2) AS clarity_pct,
    round(safe_responses / nullif(count(is_safe), 0) * 100, 2) AS safety_pct
FROM judged
WHERE starts_with(graph_version, 'i1')
GROUP BY evaluation_date, graph_version, execution_path, evaluator_name
