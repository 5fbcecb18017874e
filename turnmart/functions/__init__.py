"""Column expressions shared by the models, reports and streams."""
