SELECT question, count(*) AS estimated_turns, (sum(count(*)) OVER ())::BIGINT AS total_turns
FROM ${turns}
WHERE question NOTNULL
GROUP BY question
QUALIFY estimated_turns * 500 >= total_turns
