"""Column-level functions: band maths, parsing, labels and formatting."""
