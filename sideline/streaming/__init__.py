"""Structured Streaming jobs for the live topic and the polled feed. All jobs resume from a checkpoint."""
