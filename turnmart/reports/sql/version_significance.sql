WITH
    trials AS (
        SELECT graph_version, bool_and(passed) AS passed
        FROM ${turns}
        WHERE passed NOTNULL
        GROUP BY graph_version, run_id, thread_id, turn_index
    ),
    versions AS (
        SELECT graph_version, count(*) AS n, count(*) FILTER (passed) AS k FROM trials GROUP BY ALL
    ),
    compared AS (
        SELECT v.*, base.n AS n0, base.k AS k0, (v.k + base.k) / (v.n + base.n) AS p
        FROM versions AS v
        LEFT JOIN versions AS base
            ON base.graph_version = 'i1.0.0' AND v.graph_version IS DISTINCT FROM 'i1.0.0'
    )
SELECT graph_version, n AS trials, k AS passed, k / n AS pass_rate,
    (k / n - k0 / n0) / nullif(sqrt(p * (1 - p) * (1 / n + 1 / n0)), 0) AS z_score,
    abs(z_score) > 1.96 AS significant
FROM compared
