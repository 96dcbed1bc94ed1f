"""Structured Streaming jobs over the landing files and raw feed tables."""
