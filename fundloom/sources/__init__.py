"""Readers and writers for extracts, CSV directories, feed responses and persisted tables."""
