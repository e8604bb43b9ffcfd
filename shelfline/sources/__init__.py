"""Read raw tables and write output and intermediate tables."""
