"""Structured Streaming jobs over certificate events and landing lot files."""
