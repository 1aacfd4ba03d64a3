"""Reading sources: input tables, change-message streams and Bronze files."""
