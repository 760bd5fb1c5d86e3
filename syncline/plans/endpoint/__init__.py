"""Batch jobs that process the document endpoint's raw request log."""
