"""Readers of the landed export and the snapshot store of player tables."""
