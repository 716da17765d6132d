"""Column expressions for schedule data, using only built-in Spark functions."""
