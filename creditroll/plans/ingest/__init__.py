"""Jobs that read, stage and subset the raw feed."""
