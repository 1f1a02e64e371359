"""Spark batch and streaming jobs that suggest songs from a feed of short messages."""

__version__ = "0.1.0"
