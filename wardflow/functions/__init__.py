"""Column expressions for timestamps, text, JSON, CSV lines, URLs and vectors."""
