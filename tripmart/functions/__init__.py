"""Column expressions for money, wall-clock time, keys, codes, geometry and geocoder responses."""
