"""Column expressions and exact ranking helpers."""
