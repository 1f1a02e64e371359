"""Batch jobs: each takes its inputs and the folders to read and write."""
