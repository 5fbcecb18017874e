WITH flags AS MATERIALIZED (
    FROM ${flag_verdicts} WHERE verdict NOTNULL AND flag <> 'overall_success'
)
SELECT a.flag AS flag_a, b.flag AS flag_b, count(*) AS assessed,
    count(*) FILTER (NOT a.verdict) AS a_failed,
    count(*) FILTER (NOT b.verdict) AS b_failed,
    count(*) FILTER (NOT a.verdict AND NOT b.verdict) AS both_failed,
    both_failed * assessed / nullif(a_failed * b_failed, 0) AS lift
FROM flags AS a JOIN flags AS b ON a.evaluation = b.evaluation AND a.flag < b.flag
GROUP BY flag_a, flag_b
