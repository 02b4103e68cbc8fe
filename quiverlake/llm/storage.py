"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from quiverlake.sources.snapshot import new_folder, saved

__all__ = ["new_folder", "saved"]
