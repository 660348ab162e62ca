"""DataFrame operators: split, type and classify lines against a line schema."""
