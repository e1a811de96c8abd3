"""Structured Streaming jobs over the terminal GPS report feed."""
