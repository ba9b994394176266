"""Structured Streaming jobs over landed impression files and delivered feed files."""
