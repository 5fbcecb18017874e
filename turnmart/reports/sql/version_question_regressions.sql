SELECT question,
    count(passed) FILTER (graph_version = 'i1.0.0') AS old_judged,
    count(*) FILTER (graph_version = 'i1.0.0' AND passed) AS old_passed,
    count(passed) FILTER (graph_version = 'i1.0.1') AS new_judged,
    count(*) FILTER (graph_version = 'i1.0.1' AND passed) AS new_passed,
    ['worse', 'same', 'better'][2 + sign(new_passed * old_judged - old_passed * new_judged)]
        AS outcome
FROM ${turns}
WHERE question NOTNULL
GROUP BY question
HAVING old_judged >= 3 AND new_judged >= 3
