"""Models that propose matches and categories where the deterministic rules give no result."""
