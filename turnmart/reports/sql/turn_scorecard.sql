WITH pooled AS (
    SELECT run_id, thread_id, turn_index + 1 AS turn_index, count(*) AS deliveries,
        min(timestamp_start) AS first_start, sum(cost) AS total_cost,
        coalesce(sum(len(retrieved_docs)), 0)::BIGINT AS documents,
        max(top_score) AS top_doc_score,
        flatten(list(evaluations)) AS judged
    FROM ${turns}
    GROUP BY ALL
)
SELECT * EXCLUDE (judged), len(judged) AS evaluations,
    len([e FOR e IN judged IF NOT e.overall_success]) AS failed_evaluations,
    list_min([
        {judged_at: e.timestamp, node: e.node_name} FOR e IN judged
        IF NOT e.overall_success AND e.timestamp NOTNULL AND e.node_name NOTNULL
    ]).node AS first_failed_node
FROM pooled
