"""Column expressions for names, timestamps, money and text parsing, using only built-in Spark functions."""
