"""Column expressions: text parsing, file names, message texts and periods."""
