"""Graph analytics on accounts linked by shared identifiers and locations linked by one-way rentals."""
