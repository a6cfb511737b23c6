"""Structured Streaming jobs over claim, revert and landing-file streams."""
