-- The evaluation fact after the next delivery.
WITH
    stored AS ${evaluation_fact},
    offered AS (WITH daily_load AS (FROM next_load) FROM ${evaluation_fact})
FROM ${merged_by_node}
