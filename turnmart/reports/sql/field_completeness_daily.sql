SELECT day, graph_version, field, count(*) AS turns, count(*) - count(value) AS missing_turns,
    count(*) FILTER (regexp_matches(field, '_(ms|tokens)$') AND try_cast(value AS DOUBLE) < 0)
        AS negative_turns,
    100 * missing_turns / turns AS missing_pct
FROM (
    SELECT day, graph_version,
        COLUMNS('_(id|index|end|ms|tokens)$|^(query|response)$')::VARCHAR
    FROM ${turns}
)
UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (day, graph_version))))
GROUP BY day, graph_version, field
