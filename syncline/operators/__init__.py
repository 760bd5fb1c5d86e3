"""Reusable DataFrame transformations for building the batch and streaming jobs."""
