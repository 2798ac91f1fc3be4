"""Uploaded CSV files, stored as one row per file with its full text. Column layouts vary between files."""
