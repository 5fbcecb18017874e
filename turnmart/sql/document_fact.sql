-- The document fact over staging.
SELECT run_id, thread_id, turn_index + 1 AS turn_index, graph_version, timestamp_start,
    COLUMNS('^(content|score)$') AS 'doc_\0',
    COLUMNS(* EXCLUDE (
        run_id, thread_id, turn_index, graph_version, timestamp_start, day, content, score
    )) AS 'doc_metadata_\0'
FROM ${documents}
