"""Column expressions for times, speeds and plates, using only built-in Spark functions."""
