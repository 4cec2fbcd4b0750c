"""Data quality checks for feed and table issues that would drop or distort report rows."""
