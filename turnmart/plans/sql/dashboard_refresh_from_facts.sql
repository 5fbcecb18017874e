WITH
    merged AS ${merged_turns},
    turn_rows AS (WITH daily_load AS (FROM merged) FROM ${turns}),
    all_rows AS (
        SELECT run_id, thread_id, turn_index + 1 AS turn_index, 1 AS turn, timestamp_start, cost
        FROM turn_rows
        UNION ALL BY NAME
        SELECT run_id, thread_id, turn_index, 1 AS document, doc_score FROM ${merged_documents}
        UNION ALL BY NAME
        SELECT run_id, thread_id, turn_index, 1 AS verdict, overall_success
        FROM ${merged_evaluations}
    )
SELECT run_id, thread_id, turn_index, count(turn) AS deliveries,
    min(timestamp_start) AS first_start, sum(cost) AS total_cost, count(document) AS documents,
    max(doc_score) AS top_doc_score, count(verdict) AS evaluations,
    count(*) FILTER (NOT overall_success) AS failed_evaluations
FROM all_rows
GROUP BY ALL
