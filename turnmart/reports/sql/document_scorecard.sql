WITH held AS (
    SELECT delivery, timestamp_start, faithful, unnest(retrieved_docs, recursive := true)
    FROM (
        SELECT *, row_number() OVER () AS delivery,
            list_bool_and([e.faithfulness FOR e IN evaluations]) AS faithful
        FROM daily_load
    )
)
SELECT id AS doc_id, count(*) AS retrievals, avg(score) AS mean_score,
    count(DISTINCT delivery) AS turns, max(timestamp_start) AS last_retrieved,
    count(DISTINCT delivery) FILTER (faithful NOTNULL) AS judged_turns,
    count(DISTINCT delivery) FILTER (NOT faithful) AS unfaithful_turns,
    100 * unfaithful_turns / nullif(judged_turns, 0) AS unfaithful_pct
FROM held
WHERE id NOTNULL
GROUP BY id
