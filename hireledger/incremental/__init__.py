"""Incremental processing of rentals that arrive after the bulk export: merges, data repairs and restatements."""
