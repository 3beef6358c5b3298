"""Readers and writers for input tables, CSV deliveries, published tables and databases."""
