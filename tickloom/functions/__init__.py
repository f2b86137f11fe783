"""Column expressions for timestamps, numbers, JSON parsing and statistics."""
