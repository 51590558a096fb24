"""Column expressions: pattern matching, exact parsing and rounding."""
