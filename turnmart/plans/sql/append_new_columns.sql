SELECT run_id, thread_id, turn_index + 1 AS turn_index, graph_version, timestamp_start,
    client_region
FROM ${merged_turns}
