FROM ${merged_quality_mart}
