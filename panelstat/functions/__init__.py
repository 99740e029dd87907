"""Column expressions: cell cleaning and null-safe arithmetic."""
