WITH
    turn_rows AS ${merged_turns},
    document_rows AS ${merged_documents},
    evaluation_rows AS ${merged_evaluations},
    cost_rows AS ${merged_cost_mart},
    quality_rows AS ${merged_quality_mart}
FROM ${table_inventory}
