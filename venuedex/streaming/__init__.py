"""Streaming jobs that incrementally update tables as new files arrive.

Late data must never be dropped, so these jobs use no watermarks. State is persisted in tables
instead of the executors' state stores, where it would grow without bound.
"""
