"""Structured Streaming jobs over an arriving behaviour log."""

__all__ = [n for n in dir() if not n.startswith("_")]
