"""Column expressions for money, timestamps, parsing and masking, using only built-in Spark functions."""
