WITH
    judged AS (
        SELECT *, count(*) OVER () AS all_assessed,
            count(*) FILTER (NOT overall_success) OVER () AS all_failed
        FROM ${evaluations}
        WHERE overall_success NOTNULL
    ),
    memberships AS (
        SELECT overall_success, all_assessed, all_failed, unnest(list_distinct([
            {
                graph_version: if(chosen & 1, graph_version, NULL),
                node_name: if(chosen & 2, node_name, NULL),
                evaluator_name: if(chosen & 4, evaluator_name, NULL),
                classification: if(chosen & 8, classification, NULL)
            }
            FOR chosen IN range(16)
        ]), recursive := true)
        FROM judged
    )
SELECT graph_version, node_name, evaluator_name, classification,
    count(*) AS assessed, count(*) FILTER (NOT overall_success) AS failed,
    100 * failed / assessed AS failure_pct,
    (failed / assessed) / (all_failed / all_assessed) AS lift
FROM memberships
WHERE coalesce(graph_version, node_name, evaluator_name, classification) NOTNULL
GROUP BY graph_version, node_name, evaluator_name, classification, all_failed, all_assessed
HAVING failed >= 10 AND 2 * failed * all_assessed >= 3 * assessed * all_failed
