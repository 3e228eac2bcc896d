"""Column expressions for coordinates, times, measures and JSON records."""
