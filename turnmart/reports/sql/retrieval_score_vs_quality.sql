WITH bands AS (
    SELECT graph_version,
        if(top_score NOTNULL, least(greatest(floor(10 * top_score), 0), 9), NULL)::INTEGER
            AS score_band,
        count(*) AS turns, flatten(list(evaluations)) AS judged
    FROM ${turns}
    WHERE len(retrieved_docs) > 0
    GROUP BY ALL
)
SELECT graph_version, score_band, turns,
    100 * list_avg([e.faithfulness::INTEGER FOR e IN judged]) AS faithfulness_pct,
    100 * list_avg([e.document_relevance::INTEGER FOR e IN judged]) AS document_relevance_pct,
    100 * list_avg([e.includes_key_info::INTEGER FOR e IN judged]) AS key_info_pct
FROM bands
