SELECT index_source, namespace, language, count(*) AS retrievals, count(DISTINCT id) AS documents,
    avg(original_score) AS mean_original_score, avg(rerank_score) AS mean_rerank_score,
    avg(score_by_source) AS mean_score_by_source,
    100 * avg((rerank_score > original_score)::INTEGER) AS promoted_pct
FROM ${documents}
GROUP BY ALL
