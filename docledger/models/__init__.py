"""Small statistical models, fitted with aggregations and applied with joins."""
