-- One row per retrieved document, with its turn's key and UTC day.
SELECT run_id, thread_id, turn_index, graph_version, timestamp_start,
    (timestamp_start AT TIME ZONE 'UTC')::DATE AS day,
    unnest(retrieved_docs, recursive := true)
FROM daily_load
