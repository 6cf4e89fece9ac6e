"""Column expressions. All except the CSV splitter use only built-in Spark functions."""
