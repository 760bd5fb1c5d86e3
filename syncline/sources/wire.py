"""JSON wire format for requests and responses between the servers and the document store."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from syncline.functions.calls import is_failed_call
from syncline.functions.text import empty_to_null, null_to_empty
from syncline.sources.decoding import decode_object

REQUEST_FIELDS = (
    "secret string, action string, username string, doc_id string, content string"
)
RESPONSE_FIELDS = "ok boolean, doc_id string, doc_link string, error string"
DEFAULT_NAME = "user"

_IGNORE_NULLS_OPTIONS = {"ignoreNullFields": "true"}


def read_requests(raw_requests: DataFrame) -> DataFrame:
    """Parse each body into ``secret``, ``action``, ``name``, ``doc_id`` and ``content`` columns, applying defaults.

    ``parse_error`` is ``no_body`` for a null or empty body, ``malformed`` for any other body that is not a
    strict JSON object, and null otherwise.
    """
    decoded = decode_object(raw_requests, "body", REQUEST_FIELDS, "sent")
    request = F.col("sent")
    return decoded.withColumns(
        {
            "parse_error": F.when(null_to_empty("body") == "", "no_body").when(
                request.isNull(), "malformed"
            ),
            "secret": request["secret"],
            "action": request["action"],
            "name": F.coalesce(empty_to_null(request["username"]), F.lit(DEFAULT_NAME)),
            "doc_id": empty_to_null(request["doc_id"]),
            "content": null_to_empty(request["content"]),
        }
    ).drop("sent")


def read_responses(raw_responses: DataFrame) -> DataFrame:
    """Parse responses, replacing ``status`` and ``body`` with ``ok``, ``doc_id``, ``doc_link`` and ``error``.

    For a failed call or an unparseable body, ``ok`` is false and ``error`` gives the reason.
    """
    decoded = decode_object(
        raw_responses,
        F.when(~is_failed_call(), F.col("body")),
        RESPONSE_FIELDS,
        "answer",
    )
    response = F.col("answer")
    failure_reason = F.when(is_failed_call(), "call failed").when(
        response.isNull(), "unreadable reply"
    )
    return decoded.withColumns(
        {
            "ok": response["ok"].eqNullSafe(True),
            "doc_id": empty_to_null(response["doc_id"]),
            "doc_link": empty_to_null(response["doc_link"]),
            "error": F.coalesce(failure_reason, response["error"]),
        }
    ).drop("answer", "status", "body")


def request_body() -> Column:
    """Serialize a request row to JSON. The secret is omitted, so the result is safe to store."""
    return F.to_json(
        F.struct("action", F.col("name").alias("username"), "doc_id", "content"),
        _IGNORE_NULLS_OPTIONS,
    )


def add_secret(body: Column | str, secret: str) -> Column:
    """Add the secret to a body built by :func:`request_body` so that it is ready to send."""
    return F.concat(
        F.lit(f'{{"secret":{json.dumps(secret)},'), F.substr(body, F.lit(2))
    )
