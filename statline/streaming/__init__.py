"""Structured Streaming jobs over landed raw box-score files."""
