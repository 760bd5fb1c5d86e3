"""Column expressions for the names, titles and ids of documents and requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Titles omit the origin prefix and contain only safe characters. The store counts UTF-16 code units,
# so a character outside the Basic Multilingual Plane (BMP) counts as two.
ORIGIN_PREFIX_PATTERN = r"^[^_]*_"
UNSAFE_CHAR_PATTERN = r"[^a-zA-Z0-9._-]"
NON_BMP_CHAR_PATTERN = r"[\x{10000}-\x{10FFFF}]"

CREATED_ID_PATTERN = r"\Ad[0-9a-f]{32}\z"


def build_qualified_name(
    origin: Column | str = "origin", username: Column | str = "username"
) -> Column:
    """Build the ``{origin}_{username}`` name that a server uses to request an account's document."""
    return F.concat(origin, F.lit("_"), username)


def sanitize_name(name: Column | str) -> Column:
    """Replace every unsafe UTF-16 code unit in ``name`` with an underscore."""
    return F.regexp_replace(
        F.regexp_replace(name, NON_BMP_CHAR_PATTERN, "__"), UNSAFE_CHAR_PATTERN, "_"
    )


def document_title(name: Column | str) -> Column:
    """Return the title of a document created under ``name``, which users see as their profile name."""
    return sanitize_name(F.regexp_replace(name, ORIGIN_PREFIX_PATTERN, ""))


def derive_doc_id(request_id: Column | str) -> Column:
    """Derive a deterministic document id for a create request, so that a replay yields the same id."""
    return F.concat(F.lit("d"), F.md5(request_id))


def build_account_request_id(cycle: Column) -> Column:
    """Build the request id for the row's account in ``cycle``.

    Names are hex-encoded and hex digits sort after the separator, so ids are unambiguous for any name
    and sort like ``(origin, username)``. This ordering resolves write conflicts within a sync pass.
    """
    return F.concat_ws("/", cycle.cast("string"), F.hex("origin"), F.hex("username"))
