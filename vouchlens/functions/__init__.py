"""Column expressions using built-in Spark functions, all independent of the session time zone."""
