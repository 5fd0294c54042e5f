"""Column expressions: window bounds, tokenising, parsing and formatting."""
