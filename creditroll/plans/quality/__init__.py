"""Data quality audits and profiling for the feed and the catalogue."""
