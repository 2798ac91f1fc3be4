"""Graph algorithms on edge-list DataFrames, with a bounded number of edges per task."""
