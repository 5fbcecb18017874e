WITH
    judged AS (
        SELECT evaluation_date, graph_version, execution_path, overall_success::INTEGER AS passed
        FROM ${evaluations}
        WHERE evaluation_date NOTNULL AND overall_success NOTNULL
    ),
    aged AS (
        SELECT days.*, passed, days.evaluation_date - judged.evaluation_date AS age
        FROM (SELECT DISTINCT * EXCLUDE (passed) FROM judged) AS days
        JOIN judged
            ON days.graph_version IS NOT DISTINCT FROM judged.graph_version
            AND days.execution_path = judged.execution_path
    )
SELECT evaluation_date, graph_version, execution_path,
    count(*) FILTER (age = 0) AS assessed,
    count(*) FILTER (age BETWEEN 0 AND 6) AS assessed_7d,
    100 * avg(passed) FILTER (age BETWEEN 0 AND 6) AS success_pct_7d,
    100 * avg(passed) FILTER (age BETWEEN 7 AND 13) AS previous_pct_7d
FROM aged
GROUP BY ALL
