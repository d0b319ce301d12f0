"""Readers: landed files, text tables, catalog tables and the feed tables."""

from landfall.sources import feeds, files

__all__ = ["feeds", "files"]
