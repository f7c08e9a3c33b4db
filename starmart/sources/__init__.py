"""Data sources and sinks: input folders, the warehouse and SQL databases."""
