WITH routed AS (
    SELECT answer_path,
        [e FOR e IN evaluations IF e.node_name = 'router'][1] AS routing,
        list_bool_and([
            e.overall_success FOR e IN evaluations
            IF e.node_name IN ('generate_answer_with_rag', 'generate_simple_response')
        ]) AS answer_passed
    FROM ${turns}
    WHERE list_contains(nodes, 'router')
)
SELECT routing.classification, routing.routing_correct, answer_path, count(*) AS turns,
    count(answer_passed) AS judged_answers, count(*) FILTER (answer_passed) AS passed_answers,
    100 * avg(answer_passed::INTEGER) AS answer_pass_pct
FROM routed
GROUP BY ALL
