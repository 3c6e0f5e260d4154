"""Structured Streaming jobs over posts delivered as files by the crawler."""
