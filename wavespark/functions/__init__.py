"""Column expressions: lenient parsing, date handling, recoding."""
