"""Reusable DataFrame operators."""

from landfall.operators import skew

__all__ = ["skew"]
