"""Monthly reporting tables, built from the trusted tables."""
