"""Column expressions: building blocks that run no job of their own."""
