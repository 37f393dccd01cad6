"""Column expressions for inventory business rules, using only built-in Spark functions."""
