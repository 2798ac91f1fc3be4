"""Column expressions for timestamps, amounts, distances and CSV parsing. All run natively in the JVM."""
