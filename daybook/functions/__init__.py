"""Column-level functions: text cleaning, ISO date/time and number parsing, rounding."""
