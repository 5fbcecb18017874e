SELECT day, graph_version, source AS doc_source, count(*) AS documents,
    count(DISTINCT (run_id, thread_id, turn_index)) AS turns,
    min(score) AS min_score, avg(score) AS mean_score, max(score) AS max_score,
    round(avg(rerank_score - original_score), 9) AS mean_rerank_gain
FROM ${documents}
GROUP BY ALL
