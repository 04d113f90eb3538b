"""Column expressions: rating scale, time and number parsing, vital-sign and cohort rules."""
