"""Send HTTP requests from Spark tasks, rate-limited per server.

A request DataFrame has the columns ``server``, ``method``, ``url``, ``headers``, ``payload`` and
``timeout_s``. A ``Network`` maps it to a response DataFrame, in which ``called_at``, ``status``,
``elapsed_ms`` and ``body`` replace all of those except ``url``; other columns pass through. Requests are
built and responses are parsed with Spark expressions, so Python only handles the network I/O.
"""

import ssl
import time
import urllib.error
import urllib.request
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cache
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Network = Callable[[DataFrame], DataFrame]
Transport = Callable[[str, str, Mapping[str, str], str | None, int], tuple[int, str]]

REQUEST_ONLY_COLUMNS = ("server", "method", "headers", "payload", "timeout_s")

_RESPONSE_FIELDS = "called_at timestamp, status int, elapsed_ms int, body string"
_RESPONSE_ARROW_SCHEMA = pa.schema(
    {
        "called_at": pa.timestamp("us", "UTC"),
        "status": pa.int32(),
        "elapsed_ms": pa.int32(),
        "body": pa.string(),
    }
)


def http_request_columns(
    server: Column,
    method: str,
    url: Column,
    headers: Mapping[str, Column | str],
    timeout_s: int,
    payload: Column | None = None,
) -> dict[str, Column]:
    """Build the columns of an HTTP request. Requests with the same ``server`` share a rate limit."""
    return {
        "server": server,
        "method": F.lit(method),
        "url": url,
        "headers": F.create_map(
            *(F.lit(part) for header in headers.items() for part in header)
        ),
        "payload": F.lit(payload).cast("string"),
        "timeout_s": F.lit(timeout_s),
    }


@dataclass(frozen=True)
class UrlTransport:
    """Sends one HTTP request and returns its status and body; raises if no response is received."""

    verify_tls: bool = True

    def __call__(
        self,
        method: str,
        url: str,
        headers: Mapping[str, str],
        payload: str | None,
        timeout_s: int,
    ) -> tuple[int, str]:
        request = urllib.request.Request(
            url, None if payload is None else payload.encode(), method=method
        )
        if request.type not in ("http", "https"):
            raise ValueError(f"refusing to open a {request.type} URL")
        for name, value in headers.items():
            add_header = (
                request.add_unredirected_header
                if name == "Authorization"
                else request.add_header
            )
            add_header(name, value)
        try:
            response = urllib.request.urlopen(
                request, timeout=timeout_s, context=_tls_context(self.verify_tls)
            )
        except urllib.error.HTTPError as error_response:
            response = error_response
        with response:
            return response.status, response.read().decode(
                response.headers.get_content_charset("utf-8"), "replace"
            )


@dataclass(frozen=True)
class RateLimitedNetwork:
    """A ``Network`` that sends each server one request per ``pause_s`` on average, over concurrent connections.

    Each connection has a thread, up to ``threads`` per task, so an unresponsive server does not block others.
    A request with no response gets a null status and does not fail the task. Task retries resend requests.
    """

    transport: Transport
    pause_s: float
    connections: int = 4
    threads: int = 256

    def __call__(self, requests: DataFrame) -> DataFrame:
        connection_key = ("server", "_connection")
        interleaved = (
            requests.withColumn(
                "_connection",
                F.pmod(F.xxhash64("url", "payload"), F.lit(self.connections)),
            )
            .repartition(
                int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                *connection_key,
            )
            .withColumn(
                "_turn",
                F.row_number().over(Window.partitionBy(*connection_key).orderBy("url")),
            )
            .sortWithinPartitions("_turn")
        )
        passthrough_schema = requests.drop(*REQUEST_ONLY_COLUMNS).schema
        schema = StructType(
            [*passthrough_schema, *StructType.fromDDL(_RESPONSE_FIELDS)]
        )
        return interleaved.mapInArrow(
            lambda batches: self._answer(batches, passthrough_schema.names), schema
        )

    def _answer(
        self, batches: Iterator[pa.RecordBatch], passthrough: list[str]
    ) -> Iterator[pa.RecordBatch]:
        next_send_at: dict[tuple[str, int], float] = {}

        def process_queue(connection_key: tuple[str, int], queue: list[dict]) -> None:
            for request in queue:
                time.sleep(
                    max(0.0, next_send_at.get(connection_key, 0.0) - time.monotonic())
                )
                request.update(self._send(request))
                next_send_at[connection_key] = (
                    time.monotonic() + self.pause_s * self.connections
                )

        for batch in batches:
            requests = batch.to_pylist()
            queues = defaultdict(list)
            for request in requests:
                queues[request["server"], request["_connection"]].append(request)
            with ThreadPoolExecutor(self.threads) as pool:
                list(pool.map(process_queue, queues, queues.values()))
            responses = pa.RecordBatch.from_pylist(requests, _RESPONSE_ARROW_SCHEMA)
            yield pa.record_batch(
                [*batch.select(passthrough).columns, *responses.columns],
                [*passthrough, *_RESPONSE_ARROW_SCHEMA.names],
            )

    def _send(self, request: dict) -> dict:
        called_at = datetime.now(UTC)
        start_time = time.monotonic()
        try:
            status, body = self.transport(
                request["method"],
                request["url"],
                dict(request["headers"]),
                request["payload"],
                request["timeout_s"],
            )
        except (OSError, HTTPException, ValueError, LookupError):
            status = body = None
        elapsed_ms = round((time.monotonic() - start_time) * 1000)
        return {
            "called_at": called_at,
            "status": status,
            "elapsed_ms": elapsed_ms,
            "body": body,
        }


@cache
def _tls_context(verify: bool) -> ssl.SSLContext:
    context = ssl.create_default_context()
    if not verify:
        context.check_hostname = False
        context.verify_mode = ssl.CERT_NONE
    return context
