"""Build and parse document links and the sync state stored in an account's free-text note."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from syncline.functions.text import FINGERPRINT_DIGITS, empty_to_null
from syncline.settings import require_settings

# Synced note format: {link base}/document/d/{id}/export?format=txt&h={hash}#{username}
DOCUMENT_PATH = "/document/d/"
EXPORT_PATH = "/export?format=txt"
DOC_ID_PATTERN = r"/document/d/([a-zA-Z0-9_-]+)"
HASH_PATTERN = r"[?&]h=([a-f0-9]+)"
LINK_BASE_PATTERN = r"https?://[A-Za-z0-9.:-]+(?=/document/d/)"


def extract_doc_id(note: Column | str) -> Column:
    """Extract the first document id in the note, or null if there is none."""
    return empty_to_null(F.regexp_extract(note, DOC_ID_PATTERN, 1))


def extract_content_hash(note: Column | str) -> Column:
    """Extract the first content hash of any length in the note, or null if there is none."""
    return empty_to_null(F.regexp_extract(note, HASH_PATTERN, 1))


def doc_link(doc_id: Column | str, link_base: str) -> Column:
    """Build the public URL that serves a document's text."""
    require_settings(link_base=link_base)
    if re.search(f"{DOC_ID_PATTERN}|{HASH_PATTERN}", link_base):
        raise ValueError(
            f"the link base {link_base!r} would be read back from notes as a document id or a hash"
        )
    return F.concat(F.lit(link_base + DOCUMENT_PATH), doc_id, F.lit(EXPORT_PATH))


def build_synced_note(
    link: Column | str, content_hash: Column | str, username: Column | str
) -> Column:
    """Build the note that records a successful write."""
    return F.concat(link, F.lit("&h="), content_hash, F.lit("#"), username)


def classify_note(note: Column, username: Column, link_base: str) -> Column:
    """Classify a note as ``empty``, ``canonical`` (exactly what a sync pass writes), ``linked`` or ``free_text``."""
    doc_id = extract_doc_id(note)
    stored_hash = extract_content_hash(note)
    canonical_note = build_synced_note(
        doc_link(doc_id, link_base), stored_hash, username
    )
    return (
        F.when(empty_to_null(note).isNull(), "empty")
        .when(
            (note == canonical_note) & (F.length(stored_hash) == FINGERPRINT_DIGITS),
            "canonical",
        )
        .when(doc_id.isNotNull(), "linked")
        .otherwise("free_text")
    )


def extract_link_bases(note: Column | str) -> Column:
    """Extract the scheme and host of every document link in the note."""
    return F.regexp_extract_all(note, F.lit(LINK_BASE_PATTERN), 0)


def replace_link_base(note: Column | str, link_base: str) -> Column:
    """Replace the base of every document link with ``link_base``, leaving the rest of the note unchanged."""
    escaped_base = link_base.replace("\\", "\\\\").replace("$", "\\$")
    return F.regexp_replace(note, LINK_BASE_PATTERN, escaped_base)
