"""Readers and writers for input tables, text files, topics and stored outputs."""
