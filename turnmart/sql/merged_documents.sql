-- The document fact after the next delivery.
WITH
    stored AS ${document_fact},
    offered AS (WITH daily_load AS (FROM next_load) FROM ${document_fact})
FROM ${merged_by_turn}
