"""Streaming tables that handle out-of-order and arbitrarily late raw data."""
