FROM ${merged_cost_mart}
