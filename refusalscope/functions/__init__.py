"""Column expressions: calendar arithmetic, text rules and literals."""
