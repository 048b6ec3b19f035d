"""Column expressions: calendar arithmetic, geometry, kernels and exact sums."""
