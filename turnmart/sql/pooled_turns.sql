-- One row per fully keyed turn, with the evaluations of all its deliveries pooled.
SELECT (run_id, thread_id) AS conversation, run_id, thread_id, turn_index,
    bool_and(passed) AS passed,
    coalesce(min(nullif(answer_path, 'Other')), 'Other') AS path
FROM ${turns}
WHERE run_id NOTNULL AND thread_id NOTNULL AND turn_index NOTNULL
GROUP BY ALL
