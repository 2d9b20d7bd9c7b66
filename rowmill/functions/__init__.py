"""Column expressions for type resolution, lenient casts, timestamp formatting and array zipping."""
