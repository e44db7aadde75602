"""Column expressions that return null for unparseable input instead of raising an error."""
