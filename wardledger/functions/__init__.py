"""Column expressions for parsing raw text, building SQL fragments and formatting numbers."""
