"""Schedulable jobs that read from a warehouse and write datasets, exports and reports."""
