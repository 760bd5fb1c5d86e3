"""Column expressions for hashing, measuring and splitting unstructured text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_DIGITS = 12


def fingerprint(text: Column | str) -> Column:
    """Return the short hash stored in notes: the leading hex digits of the MD5 of the raw UTF-8 bytes.

    Its 48 bits are enough for per-account change detection, but collisions do occur across a table.
    Use :func:`digest` as a key instead.
    """
    return F.substring(F.md5(text), 1, FINGERPRINT_DIGITS)


def digest(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 of the full text, used in place of the text in shuffles and joins."""
    return F.unhex(F.sha2(text, 256))


def byte_length(text: Column | str) -> Column:
    """Return the UTF-8 byte length as a bigint, or null for null input."""
    return F.octet_length(text).cast("long")


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls with the empty string."""
    return F.coalesce(text, F.lit(""))


def lines(text: Column | str) -> Column:
    """Split the text on line feeds and drop empty lines, without trimming."""
    return F.array_remove(F.split(text, "\n"), "")


def trimmed_lines(text: Column | str) -> Column:
    """Split the text into lines, trim spaces, tabs and carriage returns, and drop blank lines."""
    trimmed = F.transform(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\r"))
    )
    return F.array_remove(trimmed, "")
