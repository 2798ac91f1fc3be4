"""Batch jobs that publish, register and validate tables built from CSV feeds, and SQL queries on those tables."""
