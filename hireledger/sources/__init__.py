"""Source feed definitions and their CSV, Parquet and streaming readers."""
