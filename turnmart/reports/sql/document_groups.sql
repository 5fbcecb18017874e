WITH RECURSIVE
    links AS (
        SELECT unnest([doc_a, doc_b]) AS here, unnest([doc_b, doc_a]) AS there
        FROM ${co_retrieved}
        WHERE 10 * turns_together >= turns_a + turns_b - turns_together
    ),
    reached (doc_id, here) AS (
        SELECT id, id FROM ${documents} WHERE id NOTNULL
        UNION
        SELECT doc_id, there FROM reached JOIN links USING (here)
    )
SELECT doc_id, min(here) AS group_id, count(*) AS group_size
FROM reached
GROUP BY ALL
