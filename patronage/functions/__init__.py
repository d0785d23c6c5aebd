"""Column expressions for money, dates, text and CSV, using only Spark built-in functions."""
