"""Column expressions used by the table jobs; every one is a native Spark expression."""
