"""Spark jobs that keep the attendance fields used in school letters up to date."""

from rollbook.settings import Settings

__all__ = ["Settings"]
