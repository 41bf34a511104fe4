"""Structured Streaming jobs over the clickstream and delivered CSV lines."""
