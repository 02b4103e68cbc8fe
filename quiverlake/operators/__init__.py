"""Table operators: save shredding, latest-state merges and population filters."""
