"""Column expressions: rounding, hash buckets, parsing and feature vectors."""
