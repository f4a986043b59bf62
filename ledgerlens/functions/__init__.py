"""Column expressions built from native Spark functions, and related helpers."""
