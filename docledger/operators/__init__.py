"""Operators that take and return DataFrames without modifying stored tables."""
