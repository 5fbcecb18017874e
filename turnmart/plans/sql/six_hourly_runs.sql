-- A row is replaced by the first later load that takes its key. Skipped rows never start after
-- the mark, so the mark is the latest start of all earlier rows.
WITH
    offered AS (
        SELECT '-infinity'::TIMESTAMPTZ AS loaded_at, (run_id, thread_id, turn_index) AS turn,
            timestamp_start
        FROM daily_load
        UNION ALL SELECT loaded_at, (run_id, thread_id, turn_index), timestamp_start FROM next_load
    ),
    runs AS (
        SELECT loaded_at,
            (SELECT max(timestamp_start) FROM offered WHERE loaded_at < n.loaded_at) AS mark,
            rows_offered
        FROM (SELECT loaded_at, count(*) AS rows_offered FROM next_load GROUP BY ALL) AS n
    ),
    taken AS (
        FROM offered LEFT JOIN runs USING (loaded_at) WHERE mark ISNULL OR timestamp_start > mark
    ),
    lives AS (
        SELECT loaded_at AS born, min(loaded_at) OVER (
            PARTITION BY turn ORDER BY loaded_at GROUPS BETWEEN 1 FOLLOWING AND 1 FOLLOWING
        ) AS replaced
        FROM taken
    )
SELECT runs.*,
    count(*) FILTER (born = loaded_at) AS rows_taken,
    count(*) FILTER (replaced = loaded_at) AS rows_replaced,
    count(born) FILTER (replaced ISNULL OR replaced > loaded_at) AS rows_stored
FROM runs LEFT JOIN lives ON born <= loaded_at
GROUP BY ALL
