"""Column functions built from Spark expressions, and SQL functions callable by name."""
