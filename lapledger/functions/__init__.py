"""Column expressions for cleaning and converting scalar values."""
