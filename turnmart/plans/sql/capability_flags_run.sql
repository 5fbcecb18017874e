WITH
    stored AS ${evaluations},
    offered AS (WITH daily_load AS (FROM next_load) FROM ${evaluations}),
    judged AS ${merged_by_node}
SELECT * EXCLUDE (survival_pct)
FROM ${funnel}
