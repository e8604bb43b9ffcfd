"""Update strategies for the stored marts: full refresh, incremental merge and backfill."""
