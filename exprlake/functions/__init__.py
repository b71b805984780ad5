"""Column expressions for labels, numbers, timestamps, JSON and statistics."""
