"""Assortment analytics: share of shelf, distribution, changes over time and store similarity."""
