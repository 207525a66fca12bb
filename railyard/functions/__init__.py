"""Column-level functions: each returns a ``Column`` of built-in expressions."""
