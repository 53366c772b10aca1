"""Batch jobs that connect operators to a store and to report directories."""
