"""Table builders, extracts, checks, reports and warehouse jobs."""
