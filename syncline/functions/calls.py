"""Classify recorded HTTP calls by their ``status`` and ``body`` columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ERROR_STATUS_RANGE = (400, 599)
HTTP_FORBIDDEN = 403


def is_failed_call() -> Column:
    """Return whether the call got no response or an error status. Never null."""
    status = F.col("status")
    return status.isNull() | status.between(*ERROR_STATUS_RANGE)


def is_usable_response() -> Column:
    """Return whether the call succeeded with a non-empty body, even if only whitespace. Never null."""
    body = F.col("body")
    return ~is_failed_call() & body.isNotNull() & (body != "")


def classify_fetch_result() -> Column:
    """Classify a fetch as ``no_answer``, ``forbidden``, ``http_error``, ``empty`` or ``usable``."""
    status = F.col("status")
    return (
        F.when(status.isNull(), "no_answer")
        .when(status == HTTP_FORBIDDEN, "forbidden")
        .when(is_failed_call(), "http_error")
        .when(~is_usable_response(), "empty")
        .otherwise("usable")
    )
