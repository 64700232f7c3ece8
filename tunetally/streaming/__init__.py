"""Structured Streaming jobs that incrementally update tables from the play and edit feeds."""
