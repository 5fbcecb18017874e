WITH
    pooled AS ${pooled_turns},
    failed AS (
        SELECT *,
            turn_index - row_number() OVER (PARTITION BY conversation ORDER BY turn_index) AS streak
        FROM pooled
        WHERE NOT passed
    ),
    streaks AS (
        SELECT run_id, thread_id, min(turn_index) + 1 AS first_turn,
            max(turn_index) + 1 AS last_turn, count(*) AS streak_length
        FROM failed
        GROUP BY run_id, thread_id, streak
        HAVING count(*) >= 3
    )
SELECT s.*,
    CASE WHEN p.passed THEN 'passed' WHEN p.path NOTNULL THEN 'unjudged' ELSE 'nothing' END
        AS followed_by
FROM streaks AS s
LEFT JOIN pooled AS p ON p.conversation = (s.run_id, s.thread_id) AND p.turn_index = s.last_turn
