"""Column expressions for dates and monetary amounts."""
