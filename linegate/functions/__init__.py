"""Column expressions: CSV field splitting, strict number grammar, UTC time helpers."""
