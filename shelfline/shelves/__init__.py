"""Analysis of product placement in shelf photos."""
