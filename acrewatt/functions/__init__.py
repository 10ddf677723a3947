"""Column expressions: text parsing, UTC calendar arithmetic, geodesy and pixel arithmetic."""
