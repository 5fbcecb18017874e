WITH
    candidates AS (
        SELECT graph_version, [
            {before: d.metadata.original_score, after: d.metadata.rerank_score}
            FOR d IN retrieved_docs
            IF d.metadata.original_score NOTNULL AND d.metadata.rerank_score NOTNULL
        ] AS docs
        FROM daily_load
    ),
    compared AS (
        SELECT graph_version, len(docs) * (len(docs) - 1) // 2 AS pairs,
            list_contains(docs, {
                before: list_max([d.before FOR d IN docs]), after: list_max([d.after FOR d IN docs])
            }) AS top_stays,
            list_sum([
                len([b FOR b IN docs IF a.before < b.before AND a.after > b.after]) FOR a IN docs
            ]) AS flips
        FROM candidates
        WHERE len(docs) >= 2
    )
SELECT graph_version, count(*) AS turns, count(*) FILTER (NOT top_stays) AS top_changed,
    sum(pairs)::BIGINT AS pairs, sum(flips)::BIGINT AS flipped_pairs,
    100 * sum(flips) / sum(pairs) AS flipped_pct
FROM compared
GROUP BY ALL
