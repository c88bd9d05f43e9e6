"""Structured Streaming jobs over the transaction and rate changelogs."""
