"""Column expressions for timestamps, text fields, ratings, error metrics and vectors."""
