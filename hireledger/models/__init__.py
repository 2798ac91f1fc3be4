"""Models trained on rental data. Each is evaluated on held-out rows and reports its quality metrics."""
