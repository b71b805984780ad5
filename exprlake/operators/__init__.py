"""DataFrame transformations for validation, reshaping and aggregation."""
