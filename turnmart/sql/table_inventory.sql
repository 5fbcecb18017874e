-- Rows per table and day, given the three facts and two marts as relations. The latency mart has
-- the same groups and turn counts as the cost mart.
WITH
    facts AS (
        SELECT 'conversation_turns' AS table_name, timestamp_start FROM turn_rows
        UNION ALL SELECT 'retrieved_docs', timestamp_start FROM document_rows
        UNION ALL SELECT 'node_evals', timestamp_start FROM evaluation_rows
    ),
    all_rows (table_name, day, covered) AS (
        SELECT table_name, (timestamp_start AT TIME ZONE 'UTC')::DATE, 1 FROM facts
        UNION ALL SELECT 'conversation_performance_daily', date, query_count FROM cost_rows
        UNION ALL SELECT 'costs_per_query', date, query_count FROM cost_rows
        UNION ALL
        SELECT 'evaluation_success_daily', evaluation_date, total_evaluations FROM quality_rows
    )
SELECT table_name, day, count(*) AS row_count, sum(covered)::BIGINT AS rows_covered
FROM all_rows
GROUP BY ALL
