"""Column expressions: text cleaning and feature hashing."""
