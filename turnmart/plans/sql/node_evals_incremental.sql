SELECT * EXCLUDE (evaluation_date, execution_path) FROM ${merged_evaluations}
