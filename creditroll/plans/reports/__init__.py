"""Rankings and other read-only reports on the catalogue."""
