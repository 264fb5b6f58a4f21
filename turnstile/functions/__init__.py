"""Column expressions: lenient parsers, calendar labels, display formats."""
