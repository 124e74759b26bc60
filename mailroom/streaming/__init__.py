"""Structured Streaming jobs over a folder of arriving mail files."""
