"""Data quality checks for the feeds: invalid values, duplicates, late data, gaps, stale prices and skew."""
