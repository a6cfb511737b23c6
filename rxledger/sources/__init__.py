"""Readers for raw tables and landing folders, and the JSON sinks."""
