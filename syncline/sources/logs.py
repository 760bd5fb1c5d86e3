"""Parse the servers' service logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Line format: "2025-03-03 08:53:34,754 [INFO] event: detail"; the detail is optional.
HEADER_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d,\d{3} \[(?:INFO|ERROR)\] "
TIME_WIDTH = len("2025-03-03 08:53:34,754")
HEADER_END = "] "
DETAIL_SEPARATOR = ": "

SERVICE_STARTED = "service started"
USERS_LISTED = "users listed"


def parse_lines(log_lines: DataFrame) -> DataFrame:
    """Add ``logged_at``, ``level``, ``event`` and ``detail``; ``logged_at`` is null for invalid lines."""
    line, message = F.col("line"), F.col("message")
    utc_text = F.concat(
        F.replace(F.substring(line, 1, TIME_WIDTH), F.lit(","), F.lit(".")), F.lit("Z")
    )
    parsed = log_lines.withColumns(
        {
            "logged_at": F.when(
                line.rlike(HEADER_PATTERN), utc_text.try_cast("timestamp")
            ),
            "level": F.substring_index(F.substring_index(line, HEADER_END, 1), "[", -1),
            "message": F.substr(line, F.instr(line, HEADER_END) + len(HEADER_END)),
        }
    )
    separator_pos = F.instr(message, DETAIL_SEPARATOR)
    return parsed.withColumns(
        {
            "event": F.substring_index(message, DETAIL_SEPARATOR, 1),
            "detail": F.when(
                separator_pos > 0,
                F.substr(message, separator_pos + len(DETAIL_SEPARATOR)),
            ),
        }
    ).drop("message")


def read_events(log_lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed events, deduplicating per origin and keeping the lowest line number.

    Parsed columns depend only on ``line``, so filters on them are pushed down below the shuffle.
    """
    deduplicated = log_lines.groupBy("origin", "line").agg(
        F.min("line_no").alias("line_no")
    )
    valid = parse_lines(deduplicated).filter(F.col("logged_at").isNotNull())
    return valid.select("origin", "line_no", "logged_at", "level", "event", "detail")
