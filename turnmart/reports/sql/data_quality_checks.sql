WITH
    kept AS (SELECT *, (run_id, thread_id, turn_index + 1) AS turn FROM ${merged_turns}),
    children AS (
        SELECT 'document' AS kind, (run_id, thread_id, turn_index) AS parent
        FROM ${merged_documents}
        UNION ALL SELECT 'evaluation', (run_id, thread_id, turn_index) FROM ${merged_evaluations}
    ),
    checked AS (
        SELECT kind, NOT EXISTS (FROM kept WHERE turn IS NOT DISTINCT FROM parent) AS orphan
        FROM children
    )
SELECT 'duplicate_turn_key' AS check_name, count(*) - count(DISTINCT turn) AS violations,
    count(*) AS rows_checked
FROM kept
UNION ALL
SELECT 'null_turn_key', count(*) FILTER (run_id ISNULL OR thread_id ISNULL OR turn_index ISNULL),
    count(*)
FROM kept
UNION ALL
SELECT 'end_before_start', count(*) FILTER (timestamp_end < timestamp_start), count(*) FROM kept
UNION ALL
SELECT 'unpriced_turn', count(*) - count(graph_prompt_price), count(*)
FROM kept LEFT JOIN token_prices USING (graph_version)
UNION ALL
SELECT 'orphan_document', count(*) FILTER (orphan), count(*)
FROM checked WHERE kind = 'document'
UNION ALL
SELECT 'orphan_evaluation', count(*) FILTER (orphan), count(*)
FROM checked WHERE kind = 'evaluation'
