"""Reusable DataFrame operators: as-of lookups over versioned dimensions,
change-log application, keyed reductions, retracting sums and size-checked
broadcasts."""
