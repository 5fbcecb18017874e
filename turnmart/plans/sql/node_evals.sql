SELECT * EXCLUDE (evaluation_date, execution_path) FROM ${evaluation_fact}
