WITH
    sightings AS (
        SELECT id AS doc_id, timestamp_start AS seen, max(content) AS doc_content
        FROM ${documents}
        WHERE id NOTNULL AND content NOTNULL AND timestamp_start NOTNULL
        GROUP BY ALL
    ),
    compared AS (
        SELECT *, lag(doc_content) OVER (PARTITION BY doc_id ORDER BY seen) AS before FROM sightings
    ),
    numbered AS (
        SELECT *, count(*) FILTER (doc_content IS DISTINCT FROM before)
            OVER (PARTITION BY doc_id ORDER BY seen) AS revision
        FROM compared
    )
SELECT doc_id, revision, doc_content, count(*) AS sightings, min(seen) AS valid_from,
    lead(min(seen)) OVER (PARTITION BY doc_id ORDER BY revision) AS valid_to
FROM numbered
GROUP BY doc_id, revision, doc_content
