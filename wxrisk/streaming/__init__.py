"""Structured Streaming jobs over a landing folder of forecast responses or lookups."""
