"""Query plans for the published tables. They take and return DataFrames without publishing any output."""
