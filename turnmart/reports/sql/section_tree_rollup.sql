WITH RECURSIVE
    used AS (FROM ${documents} WHERE source NOTNULL AND section_title NOTNULL),
    links AS (SELECT DISTINCT source, section_title AS child, parent_section AS member FROM used),
    own AS (SELECT source, section_title AS member, count(*) AS retrievals FROM used GROUP BY ALL),
    sections AS (SELECT DISTINCT source, unnest([child, member]) AS title FROM links),
    subtrees (source, title, member) AS (
        SELECT source, title, title FROM sections WHERE title NOTNULL
        UNION
        SELECT source, title, child FROM subtrees JOIN links USING (source, member)
    )
SELECT source AS doc_source, title AS section_title,
    coalesce(max(retrievals) FILTER (member = title), 0) AS own_retrievals,
    count(*) - 1 AS descendants, sum(retrievals)::BIGINT AS total_retrievals
FROM subtrees LEFT JOIN own USING (source, member)
GROUP BY ALL
