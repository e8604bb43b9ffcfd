"""Completeness, plausibility and change history of the answers collected during visits."""
