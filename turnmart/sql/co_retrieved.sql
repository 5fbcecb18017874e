-- Pairs of documents that at least two staged rows hold together.
WITH
    held AS (
        SELECT DISTINCT delivery, unnest(retrieved_docs).metadata.id AS id
        FROM (SELECT row_number() OVER () AS delivery, retrieved_docs FROM daily_load)
    ),
    counted AS MATERIALIZED (SELECT *, count(*) OVER (PARTITION BY id) AS turns FROM held)
SELECT a.id AS doc_a, b.id AS doc_b, count(*) AS turns_together,
    a.turns AS turns_a, b.turns AS turns_b
FROM counted AS a JOIN counted AS b ON a.delivery = b.delivery AND a.id < b.id
GROUP BY ALL
HAVING count(*) >= 2
