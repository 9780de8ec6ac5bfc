"""Column expressions. All of them compile to Spark's built-in functions."""
