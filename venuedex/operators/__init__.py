"""DataFrame transformations. They write only intermediate results."""
