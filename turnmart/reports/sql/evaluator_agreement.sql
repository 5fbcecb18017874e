WITH outcomes AS (
    SELECT x.evaluator_name AS evaluator_a, y.evaluator_name AS evaluator_b,
        count(*) FILTER (x.passed AND y.passed) AS p,
        count(*) FILTER (x.passed AND NOT y.passed) AS a,
        count(*) FILTER (NOT x.passed AND y.passed) AS b,
        count(*) FILTER (NOT x.passed AND NOT y.passed) AS f
    FROM ${votes} AS x
    JOIN ${votes} AS y ON x.item = y.item AND x.evaluator_name < y.evaluator_name
    GROUP BY ALL
)
SELECT evaluator_a, evaluator_b, p AS both_pass, a AS only_a_pass, b AS only_b_pass, f AS both_fail,
    100 * (p + f) / (p + a + b + f) AS agreement_pct,
    2 * (p * f - a * b) / nullif((p + a) * (a + f) + (p + b) * (b + f), 0) AS kappa
FROM outcomes
