"""Column expressions: time formatting, text, geometry."""
