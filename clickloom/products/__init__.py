"""Product affinity and trend analysis."""
