"""Column expressions for JSON and CSV fields, UTC timestamps, correlation and evaluation metrics."""
