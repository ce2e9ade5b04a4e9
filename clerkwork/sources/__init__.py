"""Storage layer: schemas, readers, writers and persisted state."""
