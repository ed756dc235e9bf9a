"""Column expressions: lenient typing, derived inputs, hashing, metrics."""
