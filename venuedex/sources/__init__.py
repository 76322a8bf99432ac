"""I/O for input tables, stored datasets, exports and the shared scratch folder."""
