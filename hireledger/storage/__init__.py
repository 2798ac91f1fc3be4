"""Storage layer: published tables and their catalog, dead-letter records, incremental tables and scratch space."""
