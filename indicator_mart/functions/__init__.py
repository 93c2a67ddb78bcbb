"""Column expressions for cell parsing, CSV parsing and arithmetic on measures."""
