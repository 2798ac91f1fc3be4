"""Data quality: dead-letter handling, feed quality reports and validation of published tables."""
