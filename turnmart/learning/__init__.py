"""Models trained on the logs for regression, classification, forecasting and topic modeling."""
