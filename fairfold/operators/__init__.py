"""Table-agnostic DataFrame transformations that take column roles as arguments."""
