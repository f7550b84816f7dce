"""Column expressions: cell cleaning, calendar periods and financial arithmetic."""
