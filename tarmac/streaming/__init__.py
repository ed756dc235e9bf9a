"""Structured Streaming jobs over arriving delivery files and departure reports."""
