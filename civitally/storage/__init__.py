"""Storage layer: warehouse catalog tables and shared scratch space."""
