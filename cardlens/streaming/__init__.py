"""Structured Streaming jobs. Each stores its output table and checkpoint in one directory and resumes from there."""
