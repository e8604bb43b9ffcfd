"""Data marts, shelf analytics and streaming feeds for a retail field sales team."""

from shelfline.marts.graph import Marts, StoredMarts
from shelfline.plans.refresh import refresh
from shelfline.settings import Settings

__all__ = ["Marts", "Settings", "StoredMarts", "refresh"]
