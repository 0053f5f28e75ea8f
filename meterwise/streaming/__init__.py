"""Structured Streaming versions of the usage and billing feeds."""
