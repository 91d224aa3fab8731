"""Column expressions: text preparation, search predicates, vector arithmetic, JSON and XML."""
