"""Structured Streaming jobs.

Every ``start_*`` function takes streaming DataFrames and an output folder, keeps its checkpoint in
that folder and returns the running query. Starting it again on the same folder resumes it.
"""
