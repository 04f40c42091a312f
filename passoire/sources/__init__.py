"""Readers and writers: project tables, text lot files and the clean table."""
