"""Data quality checks on raw tables and marts for missing, duplicate, late or suspicious data."""
