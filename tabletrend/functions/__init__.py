"""Column expressions for text, numbers and timestamps."""
