"""Column expressions for cleaning raw strings. None of them raises on invalid input."""
