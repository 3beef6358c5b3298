"""Column expressions for feed value parsing, CSV parsing, name normalisation and hashing."""
