"""Fitting, storing and applying win probability models."""
