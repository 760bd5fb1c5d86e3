"""Table-backed document store: route requests, apply them in bulk and build responses.

A *command* is an accepted request: ``request_id``, ``seq``, ``action``, ``name``, ``doc_id`` and
``content``. Updates overwrite the full content and soft deletes are never undone, so a log of any length
is applied with one aggregation per document instead of sequentially. A persisted store is clustered by
``doc_id``, which is the only join key in the merges, so only the commands are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncline.functions.names import derive_doc_id, document_title
from syncline.functions.notes import doc_link
from syncline.operators.keyed import distinct_keys, latest_per_key, salted_lookup
from syncline.settings import endpoint_secret
from syncline.sources.schemas import DOCS, REQUEST_ORDER

ACTIONS = ("create", "update", "delete")
PUBLIC_SHARING = "link_view"

# Error messages the endpoint returns for rejected requests.
ERROR_TEXTS = {
    "no_body": "No body",
    "malformed": "Malformed body",
    "unauthorized": "Unauthorized",
}
UNKNOWN_ACTION_TEXT = "Unknown action: "
ABSENT_ACTION = "undefined"


def is_public() -> Column:
    """True for a document that anyone with its link can read; never null."""
    return ~F.col("trashed") & F.col("sharing").eqNullSafe(PUBLIC_SHARING)


def is_accepted() -> Column:
    """True where the ``route`` is a supported store action."""
    return F.col("route").isin(*ACTIONS)


def store_checksum(docs: DataFrame) -> Column:
    """Return a checksum of all document ids as a scalar subquery, used to derive new ids.

    The checksum is stable for the same store and changes once a document is added, so retries
    derive the same ids and later sync passes derive unused ones.
    """
    id_hash = F.conv(F.substring(F.md5("doc_id"), 1, 15), 16, 10).cast("long")
    return docs.select(F.coalesce(F.bit_xor(id_hash), F.lit(0))).scalar()


def request_route(secret: str | None) -> Column:
    """Return the route of a decoded request: its action, or the first rejection reason."""
    return (
        F.when(F.col("parse_error").isNotNull(), F.col("parse_error"))
        .when(~F.col("secret").eqNullSafe(endpoint_secret(secret)), "unauthorized")
        .when(F.col("action").isin(*ACTIONS), F.col("action"))
        .otherwise("unknown_action")
    )


def route_requests(requests: DataFrame, secret: str | None) -> DataFrame:
    """Add ``route`` and ``error`` to decoded requests, drop the secret, and null out rejected payloads."""
    route = F.col("route")
    unknown_action_error = F.concat(
        F.lit(UNKNOWN_ACTION_TEXT), F.coalesce("action", F.lit(ABSENT_ACTION))
    )
    error = F.when(route == "unknown_action", unknown_action_error)
    for reason, message in ERROR_TEXTS.items():
        error = error.when(route == reason, message)
    payload = {
        name: F.when(is_accepted(), F.col(name))
        for name in ("action", "name", "doc_id", "content")
    }
    routed = requests.withColumn("route", request_route(secret))
    return routed.withColumns({"error": error, **payload}).drop(
        "secret", "parse_error", "body"
    )


def rejected_requests(routed: DataFrame) -> DataFrame:
    """Return rejected requests and their reasons for quarantine. Bodies are omitted as they may contain secrets."""
    return routed.filter(~is_accepted()).select(
        "request_id", "seq", "received_at", "route", "error"
    )


def with_target_doc_ids(commands: DataFrame) -> DataFrame:
    """Set each create's ``doc_id`` to the id derived from its ``request_id``."""
    is_create = F.col("action") == "create"
    return commands.withColumn(
        "doc_id",
        F.when(is_create, derive_doc_id("request_id")).otherwise(F.col("doc_id")),
    )


def flag_effective_requests(requests: DataFrame, docs: DataFrame) -> DataFrame:
    """Add ``takes_effect`` to distinct routed requests and set ``doc_id`` to the target document.

    A create takes effect unless its document is already in ``docs``. An update or delete takes effect
    if its document is in ``docs`` or is created by an earlier request.
    """
    position = F.struct(*REQUEST_ORDER)
    create_position = F.col("born")
    is_create = F.col("action") == "create"
    targeted = with_target_doc_ids(requests)
    creates = targeted.filter(is_create).select("doc_id", position.alias("born"))
    doc_ids = docs.select("doc_id", F.lit(True).alias("stored")).join(
        creates, "doc_id", "full"
    )
    is_stored = F.col("stored").isNotNull()
    takes_effect = F.when(is_create, ~is_stored).otherwise(
        is_stored | (create_position.isNotNull() & (create_position < position))
    )
    return (
        salted_lookup(targeted, doc_ids, ["doc_id"])
        .withColumn("takes_effect", takes_effect)
        .drop("stored", "born")
    )


def effective_commands(routed: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the commands that take effect on ``docs``, including those that leave its values unchanged."""
    return (
        flag_effective_requests(routed.filter(is_accepted()), docs)
        .filter("takes_effect")
        .drop("takes_effect")
    )


def new_document_columns() -> dict[str, Column]:
    """Return the column expressions, other than ``content``, that turn a create into a document row."""
    return {
        "doc_id": derive_doc_id("request_id"),
        "title": document_title("name"),
        "sharing": F.lit(PUBLIC_SHARING),
        "trashed": F.lit(False),
    }


def apply_creates(docs: DataFrame, commands: DataFrame) -> DataFrame:
    """Append one shared document per create, skipping requests that were already applied."""
    new_docs = (
        commands.filter(F.col("action") == "create")
        .withColumns(new_document_columns())
        .select(DOCS.columns)
    )
    return docs.unionByName(new_docs.join(docs, "doc_id", "left_anti"))


def apply_updates(docs: DataFrame, commands: DataFrame) -> DataFrame:
    """Set each document's content from its latest update. Updates to unknown ids are ignored."""
    updates = commands.filter(F.col("action") == "update").select(
        "doc_id", *REQUEST_ORDER, "content"
    )
    latest = latest_per_key(updates, ["doc_id"], REQUEST_ORDER).select(
        "doc_id", F.col("content").alias("new_content")
    )
    merged = docs.join(latest, "doc_id", "left")
    return merged.withColumn("content", F.coalesce("new_content", "content")).select(
        docs.columns
    )


def apply_deletes(docs: DataFrame, commands: DataFrame) -> DataFrame:
    """Soft-delete the documents targeted by deletes by setting ``trashed``."""
    targets = distinct_keys(commands.filter(F.col("action") == "delete"), ["doc_id"])
    merged = docs.join(targets.withColumn("deleted", F.lit(True)), "doc_id", "left")
    return merged.withColumn("trashed", F.coalesce("deleted", "trashed")).select(
        docs.columns
    )


def patch_documents(docs: DataFrame, patches: DataFrame) -> DataFrame:
    """Upsert ``patches`` (one row per document) into ``docs``. Null patch columns keep their existing values."""
    value_cols = [name for name in DOCS.columns if name != "doc_id"]
    merged = docs.join(
        patches.select("doc_id", F.struct(*value_cols).alias("patch")), "doc_id", "full"
    )
    return merged.select(
        "doc_id",
        *(F.coalesce(f"patch.{name}", name).alias(name) for name in value_cols),
    )


def replay_requests(docs: DataFrame, routed: DataFrame) -> DataFrame:
    """Apply distinct routed requests to the store, as if they ran sequentially in log order."""
    return merge_commands(docs, latest_commands(routed.filter(is_accepted())))


def latest_commands(commands: DataFrame) -> DataFrame:
    """Return one row per target ``doc_id`` with its latest ``create``, ``update`` and ``delete``.

    Earlier commands can be ignored: if the latest of an action precedes the create, they all do. Each map
    task shuffles one row per document, regardless of how often the document is written.
    """
    command = F.struct(F.struct(*REQUEST_ORDER).alias("place"), "name", "content")
    targeted = with_target_doc_ids(commands).filter(F.col("doc_id").isNotNull())
    return targeted.groupBy("doc_id").agg(
        *(F.max(F.when(F.col("action") == a, command)).alias(a) for a in ACTIONS)
    )


def merge_commands(docs: DataFrame, last: DataFrame) -> DataFrame:
    """Merge the :func:`latest_commands` of a log or sync pass into ``docs`` with one full outer join."""
    is_stored = F.col("is_stored").isNotNull()

    def takes_effect(action: str) -> Column:
        return F.col(action).isNotNull() & (
            is_stored | (F.col(f"{action}.place") > F.col("create.place"))
        )

    def initial_value(column: str, default: Column | str | bool) -> Column:
        return F.when(is_stored, F.col(column)).otherwise(default)

    merged = docs.withColumn("is_stored", F.lit(True)).join(last, "doc_id", "full")
    return merged.filter(is_stored | F.col("create").isNotNull()).select(
        "doc_id",
        initial_value("title", document_title("create.name")).alias("title"),
        F.when(takes_effect("update"), F.col("update.content"))
        .otherwise(initial_value("content", F.col("create.content")))
        .alias("content"),
        initial_value("sharing", PUBLIC_SHARING).alias("sharing"),
        (takes_effect("delete") | initial_value("trashed", False)).alias("trashed"),
    )


def build_responses(routed: DataFrame, docs: DataFrame, link_base: str) -> DataFrame:
    """Build the response to each distinct routed request: ``ok``, a create's id and link, or an ``error``."""
    is_create = F.col("route") == "create"
    new_id = F.when(is_create, F.col("doc_id"))
    return flag_effective_requests(routed, docs).select(
        "request_id",
        (is_create | F.col("takes_effect")).alias("ok"),
        new_id.alias("doc_id"),
        doc_link(new_id, link_base).alias("doc_link"),
        "error",
    )


def publish_docs(docs: DataFrame, link_base: str) -> DataFrame:
    """Return the id, link, title and content of every publicly shared document that is not trashed."""
    link = doc_link("doc_id", link_base).alias("doc_link")
    return docs.filter(is_public()).select("doc_id", link, "title", "content")
