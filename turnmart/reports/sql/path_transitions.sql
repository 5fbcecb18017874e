WITH
    pooled AS ${pooled_turns},
    moves AS (
        SELECT a.path AS from_path, a.passed IS FALSE AS from_failed,
            coalesce(b.path, 'End') AS to_path, count(*) AS transitions
        FROM pooled AS a
        LEFT JOIN pooled AS b ON a.conversation = b.conversation AND b.turn_index = a.turn_index + 1
        GROUP BY ALL
    )
SELECT *,
    100 * transitions / sum(transitions) OVER (PARTITION BY from_path, from_failed) AS share_pct
FROM moves
