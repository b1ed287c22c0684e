"""Column expressions, JSON schemas and the model's feature contract."""
