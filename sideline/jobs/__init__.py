"""Batch jobs: entry points that take input and output paths and are safe to retry."""
