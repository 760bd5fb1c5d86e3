"""Match create requests received by the endpoint to the polls that caused them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.names import build_qualified_name
from syncline.functions.text import digest
from syncline.functions.times import MILLISECOND, SECOND, micros_between, to_whole_units
from syncline.operators.as_of import match_as_of
from syncline.operators.keyed import lookup
from syncline.operators.store import route_requests
from syncline.settings import FETCH_TIMEOUT_S, STORE_TIMEOUT_S
from syncline.sources.fetches import read_contents
from syncline.sources.schemas import FETCH_ORDER, FETCHES, RAW_REQUESTS, TableSpec
from syncline.sources.tables import Workspace
from syncline.sources.wire import read_requests
from syncline.streaming.history import HistoryTable
from syncline.streaming.runner import AVAILABLE_NOW, Pace, read_stream, start_stream

MAX_LAG = (FETCH_TIMEOUT_S + STORE_TIMEOUT_S) * SECOND

_JOIN_KEYS = ("text", "name")

ARRIVALS_TABLE = "arrived_polls_and_creates"
EVENTS = HistoryTable(
    "polls_and_creates",
    "at timestamp, is_poll boolean, id string, name string, text binary",
    "at",
)
PROVENANCE = TableSpec(
    "create_provenance",
    "request_id string, name string, fetch_id bigint, lag_ms bigint, received_at timestamp",
    ("request_id",),
    time="received_at",
)


def create_provenance_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    secret: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``create_provenance``, which links each create request to the latest poll that could have caused it.

    The poll must have the same name and content, and precede the request by at most the fetch and store timeouts
    combined. An unmatched create produced a document that no server requested. Either side may arrive first.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    polls = read_contents(read_stream(workspace, FETCHES, pace)).select(
        "fetched_at",
        F.lit(True),
        F.col("fetch_id").cast("string"),
        build_qualified_name(),
        digest("content"),
    )
    requests = route_requests(
        read_requests(read_stream(workspace, RAW_REQUESTS, pace)), secret
    )
    creates = requests.filter(F.col("route") == "create").select(
        "received_at", F.lit(False), "request_id", "name", digest("content")
    )
    events = polls.union(creates).toDF("at", "is_poll", "id", "name", "text")
    start_stream(
        workspace, events, ARRIVALS_TABLE, _match_creates, pace
    ).awaitTermination()
    return workspace.stored(PROVENANCE).drop("received_at")


def _match_creates(step: Workspace, batch: DataFrame) -> None:
    """Match the batch's creates to polls, and rematch earlier creates affected by the batch's polls."""
    arrivals = step.write(ARRIVALS_TABLE, batch.distinct())
    event_time = F.unix_micros("at")
    # A poll affects creates up to MAX_LAG after it, whose other candidate polls are also within MAX_LAG of it.
    history = EVENTS.during(
        step,
        arrivals.select(
            (event_time - MAX_LAG).alias("start"), (event_time + MAX_LAG).alias("end")
        ),
    )
    is_poll = F.col("is_poll")

    def semi_join(left: DataFrame, right: DataFrame) -> DataFrame:
        return lookup(
            left, right.select(*_JOIN_KEYS).distinct(), _JOIN_KEYS, "left_semi"
        )

    affected_creates = semi_join(history.filter(~is_poll), arrivals.filter(is_poll))
    creates = arrivals.filter(~is_poll).unionByName(affected_creates)
    polls = semi_join(arrivals.unionByName(history).filter(is_poll), creates).select(
        *_JOIN_KEYS,
        F.col("at").alias("fetched_at"),
        F.col("id").try_cast("long").alias("fetch_id"),
    )
    lag = micros_between("fetched_at", "at")
    matches = match_as_of(creates, polls, _JOIN_KEYS, "at", FETCH_ORDER).select(
        F.col("id").alias("request_id"),
        "name",
        F.when(lag <= MAX_LAG, F.col("fetch_id")).alias("fetch_id"),
        F.when(lag <= MAX_LAG, to_whole_units(lag, MILLISECOND)).alias("lag_ms"),
        F.col("at").alias("received_at"),
    )
    EVENTS.append(step, arrivals)
    step.upsert(PROVENANCE, matches)
