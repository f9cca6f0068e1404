"""Column expressions: JSON parsing and extraction, URLs, map text."""
