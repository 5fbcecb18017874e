WITH
    weeks AS (
        SELECT date_trunc('week', day)::DATE AS week_start, index_source,
            count(*) AS documents, avg(score) AS mean_score,
            list(least(greatest(floor(10 * score), 0), 9)) AS bands
        FROM ${documents}
        WHERE day NOTNULL AND score NOTNULL
        GROUP BY ALL
    ),
    shares AS (
        SELECT * EXCLUDE (bands),
            [(len([b FOR b IN bands IF b = band]) + 1) / (documents + 10) FOR band IN range(10)]
                AS s
        FROM weeks
    )
SELECT w.* EXCLUDE (s),
    list_sum([(w.s[i] - r.s[i]) * ln(w.s[i] / r.s[i]) FOR i IN range(1, 11)]) AS stability_index
FROM shares AS w
LEFT JOIN shares AS r
    ON r.index_source IS NOT DISTINCT FROM w.index_source AND r.week_start = w.week_start - 7
