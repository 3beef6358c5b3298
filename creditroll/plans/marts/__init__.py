"""Jobs that maintain datamart tables."""
