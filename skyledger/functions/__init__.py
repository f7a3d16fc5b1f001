"""Column expressions for time, spherical geometry, JSON and report fields."""
