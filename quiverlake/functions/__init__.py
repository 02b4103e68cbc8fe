"""Column rules and aggregate building blocks."""
