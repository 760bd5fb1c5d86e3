"""Audit, maintenance and publishing jobs for the document store."""
