"""Jobs that build, extend and export the relational catalogue."""
