"""Structured Streaming jobs over an archive that grows by arriving files."""
