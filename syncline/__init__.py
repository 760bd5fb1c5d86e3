"""Incremental content synchronisation on Spark.

Many servers (origins) serve one text per account. Syncline fingerprints those texts, copies new and
changed ones into a shared document store, and records each document's link and fingerprint in the
account's note.
"""

__version__ = "0.1.0"
