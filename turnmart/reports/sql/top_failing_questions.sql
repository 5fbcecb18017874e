WITH asked AS (
    SELECT question, count(*) AS turns, count(passed) AS judged_turns,
        count(*) FILTER (NOT passed) AS failed_turns, count(DISTINCT thread_id) AS threads
    FROM ${turns}
    WHERE question NOTNULL
    GROUP BY ALL
)
SELECT question, row_number() OVER (ORDER BY failed_turns DESC, question)::INTEGER AS place,
    * EXCLUDE (question)
FROM asked
WHERE failed_turns > 0
QUALIFY place <= 100
