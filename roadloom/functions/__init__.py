"""Column expressions over lines, coordinates and tags."""
