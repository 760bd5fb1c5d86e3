"""Parse the panels' responses to "list all users" requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncline.functions.calls import is_failed_call
from syncline.operators.keyed import latest_per_key
from syncline.sources.decoding import STRICT_JSON, decode_object
from syncline.sources.schemas import ACCOUNT_KEY, ACCOUNTS, LISTING_ORDER

HEADER = ("listing_id", "origin", "listed_at")
USER_FIELDS = "username string, subscription_url string, note string"

_QUOTED_BRACE = r'"(\{|\\u007[bB])'


def decode_listings(listings: DataFrame) -> DataFrame:
    """Add ``listing_state`` (``failed``, ``unreadable`` or ``ok``) and ``users``.

    ``users`` is null unless the state is ``ok``. Elements are kept as JSON text so that a malformed
    element does not affect the others. ``body`` is retained only for failed or unreadable listings.
    """
    body, users = F.col("body"), F.col("answer.users")
    decoded = decode_object(
        listings, F.when(~is_failed_call(), body), "users array<string>", "answer"
    )
    state = (
        F.when(is_failed_call(), "failed")
        .when(users.isNull(), "unreadable")
        .otherwise("ok")
    )
    return decoded.withColumns(
        {
            "listing_state": state,
            "users": _nullify_string_elements(users, body),
            "body": F.when(users.isNull(), body),
        }
    ).drop("answer")


def valid_listings(listings: DataFrame) -> DataFrame:
    """Return the header columns and ``users`` of listings whose state is ``ok``."""
    return (
        decode_listings(listings)
        .filter(F.col("listing_state") == "ok")
        .select(*HEADER, "users")
    )


def latest_listings(listings: DataFrame) -> DataFrame:
    """Return the latest listing for each origin."""
    return latest_per_key(listings, ["origin"], LISTING_ORDER)


def count_users(decoded: DataFrame) -> DataFrame:
    """Return each listing's state and user array size ``n``, which is 0 unless the state is ``ok``."""
    n_users = F.coalesce(F.array_size("users"), F.lit(0)).cast("long")
    return decoded.select("origin", "listing_id", "listing_state", n_users.alias("n"))


def explode_users(decoded: DataFrame, spread: bool = True) -> DataFrame:
    """Explode ``users`` into one row per element, with ``element_no``, the raw text and the three user fields.

    Non-object elements have null fields. Other listing columns pass through. With ``spread``, elements are
    shuffled before parsing, which deduplicates listings and distributes large ones across tasks.
    Full-history jobs disable ``spread`` because they already have enough listings to parallelize.
    """
    passthrough_columns = [
        name
        for name in decoded.columns
        if name not in ("status", "body", "listing_state", "users")
    ]
    elements = decoded.select(
        *passthrough_columns, F.posexplode("users").alias("element_no", "element")
    )
    user = F.from_json(
        F.when(F.col("element").startswith("{"), F.col("element")),
        USER_FIELDS,
        STRICT_JSON,
    )
    return (elements.distinct() if spread else elements).select(
        "*", F.inline(F.array(user))
    )


def named_users(decoded: DataFrame, spread: bool = True) -> DataFrame:
    """Return the rows of :func:`explode_users` with a non-null username, keeping duplicate usernames."""
    return (
        explode_users(decoded, spread)
        .filter(F.col("username").isNotNull())
        .drop("element")
    )


def listed_users(decoded: DataFrame) -> DataFrame:
    """Return accounts deduplicated by key, keeping the last element. Expects one listing per origin."""
    users = named_users(decoded).select(*ACCOUNTS.columns, "element_no")
    return latest_per_key(users, ACCOUNT_KEY, ["element_no"]).drop("element_no")


def current_users(listings: DataFrame) -> DataFrame:
    """Return the users in each origin's latest valid listing."""
    return listed_users(latest_listings(valid_listings(listings)))


def rejected_listings(decoded: DataFrame) -> DataFrame:
    """Return distinct failed and unreadable listings with their ``reason`` and raw ``payload``, for quarantine."""
    invalid = decoded.filter(F.col("listing_state") != "ok")
    return invalid.select(
        *HEADER, F.col("listing_state").alias("reason"), F.col("body").alias("payload")
    ).distinct()


def rejected_elements(decoded: DataFrame) -> DataFrame:
    """Return elements without a username, using the schema of :func:`rejected_listings` plus ``element_no``."""
    invalid = explode_users(decoded).filter(F.col("username").isNull())
    return invalid.select(
        *HEADER,
        F.lit("no_username").alias("reason"),
        F.col("element").alias("payload"),
        "element_no"
    )


def _nullify_string_elements(users: Column, body: Column) -> Column:
    """Null out JSON string elements whose unquoted text could be mistaken for an object.

    They are detected by inserting a space wherever a quote precedes an opening brace and checking whether the
    element's prefix changes. This needs a second parse, which runs only for bodies containing such a brace.
    """
    spaced = F.from_json(
        F.regexp_replace(body, _QUOTED_BRACE, '" {'), "users array<string>", STRICT_JSON
    )["users"]
    masked = F.zip_with(
        users,
        spaced,
        lambda raw, padded: F.when(raw.startswith("{") == padded.startswith("{"), raw),
    )
    return F.when(body.contains('"{') | body.contains('"\\u007'), masked).otherwise(
        users
    )
