"""End-to-end jobs: each reads tables from a location and returns a DataFrame."""
