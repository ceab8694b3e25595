"""Structured Streaming jobs over a folder of arriving trip files."""
