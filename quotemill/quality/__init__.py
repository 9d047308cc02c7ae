"""Data quality checks, which block publishing on failure, and non-blocking monitors."""
