"""Count keys across a corpus and join the counts back to the texts that contain them.

A text has about as many keys (shingles, byte n-grams) as words or bytes, too many to shuffle one row
per key. Texts are therefore packed into *parcels*, batches of bounded size. A parcel sends each distinct key
once, in one packed request row per hash bucket, and the bucket returns results in the same order, without the
keys. Even a hot key reaches its bucket only once per parcel, and the number of buckets scales with
the corpus.

With n parcels this shuffles n * n rows, and each bucket reads n. A large corpus therefore routes requests through
*relays*, an intermediate aggregation step. A relay merges the requests of sqrt(n) parcels for one key range, queries
the sqrt(n) buckets of that range as if it were a parcel, and distributes the results. No task then sends or reads
more than about sqrt(n) rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from syncline.llm.arrays import (
    GOLDEN_RATIO_64,
    PackedTexts,
    slice_batches,
    find_run_offsets,
    factorize,
)
from syncline.sources.folders import Stage

# A task needs up to 40 times this much memory. Larger parcels mean fewer shuffled rows.
PARCEL_BYTES = 4 << 20
# Above this many parcels, requests go through relays. This affects performance but never the result.
MAX_DIRECT_PARCELS = 1 << 15

# Returns a parcel's 64-bit keys and a mask of the keys to count (None counts all).
KeyExtractor = Callable[[pa.Table], tuple[np.ndarray, np.ndarray | None]]

_KEY_COUNTS_SCHEMA = "parcel long, bucket long, keys binary, counts binary"
_LOOKUP_RESULTS_SCHEMA = "parcel long, bucket long, answers binary"


@dataclass(frozen=True)
class ParcelTable:
    """A staged table of ``count`` rows, each with a ``parcel`` id and its compressed ``content``."""

    rows: DataFrame
    count: int

    @classmethod
    def pack(
        cls, docs: DataFrame, stage: Stage, parcel_bytes: int = PARCEL_BYTES
    ) -> ParcelTable:
        """Pack rows with a ``text`` column within each partition, without a shuffle. A text is never split."""

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slice_batches(batches, parcel_bytes):
                yield pa.record_batch({"content": [_compress(batch)]})

        packed = docs.mapInArrow(pack_batches, "content binary")
        rows = stage(packed.withColumn("parcel", F.monotonically_increasing_id()))
        return cls(rows, rows.count())

    def tally(
        self, extract_keys: KeyExtractor, key_type: type = np.uint64
    ) -> KeyCounts:
        """Count the occurrences of each key per parcel and partition them by bucket, truncating keys to ``key_type``."""
        if self.count <= MAX_DIRECT_PARCELS:
            return KeyCounts(
                self._own_tallies(extract_keys, self.count, key_type), np.uint32
            )
        fan_out = isqrt(self.count) + 1

        def merge_requests(requests: pa.Table) -> pa.Table:
            keys, index = _factorize_in_bucket_order(
                _unpack_values(requests["keys"], np.uint64)[0]
            )
            counts = np.bincount(
                index, _unpack_values(requests["counts"], np.uint32)[0]
            ).astype(np.uint64)
            return pa.table(
                _partition_counts_by_bucket(
                    requests["relay"][0], keys, counts, fan_out * fan_out, key_type
                )
            )

        relay = F.pmod(F.xxhash64("parcel"), F.lit(fan_out))
        relayed = self._own_tallies(extract_keys, fan_out, np.uint64).withColumn(
            "relay", relay
        )
        return KeyCounts(
            relayed.groupBy("relay", "bucket").applyInArrow(
                merge_requests, _KEY_COUNTS_SCHEMA
            ),
            np.uint64,
            relayed,
            fan_out,
        )

    def frequencies(self, extract_keys: KeyExtractor) -> DataFrame:
        """Return each key's corpus frequency as ``uint32`` lookup results, possibly slightly overestimated.

        Only 32 bits of a key reach its bucket, so a few keys collide and are counted together. A key still
        gets the same result in every parcel, and a result of 1 guarantees that it is unique.
        """
        key_counts = self.tally(extract_keys, np.uint32)
        count_type = key_counts.count_type

        def sum_counts(requests: pa.Table) -> pa.Table:
            keys, offsets = _unpack_values(requests["keys"], np.uint32)
            index = factorize(keys)[1]
            sums = np.bincount(index, _unpack_values(requests["counts"], count_type)[0])
            return _build_lookup_results(
                requests,
                np.minimum(sums, np.iinfo(np.uint32).max).astype(np.uint32)[index],
                offsets,
            )

        return key_counts.hand_back(
            key_counts.rows.groupBy("bucket").applyInArrow(
                sum_counts, _LOOKUP_RESULTS_SCHEMA
            ),
            np.uint32,
        )

    def with_rows(
        self,
        rows: DataFrame,
        combine: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup on ``parcel`` and call ``combine`` with each parcel's content and its matching ``rows``."""

        def process_parcel(parcel: pa.Table, matching_rows: pa.Table) -> pa.Table:
            return combine(_decompress(parcel["content"][0]), matching_rows)

        return (
            self.rows.groupBy("parcel")
            .cogroup(rows.groupBy("parcel"))
            .applyInArrow(process_parcel, schema)
        )

    def _own_tallies(
        self, extract_keys: KeyExtractor, n_buckets: int, key_type: type
    ) -> DataFrame:
        def count_parcel_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for parcel, content in zip(
                    batch["parcel"], batch["content"], strict=True
                ):
                    keys, count_mask = extract_keys(_decompress(content))
                    keys, index = _factorize_in_bucket_order(keys)
                    counts = np.bincount(
                        index if count_mask is None else index[count_mask],
                        minlength=len(keys),
                    )
                    yield _partition_counts_by_bucket(
                        parcel, keys, counts.astype(np.uint32), n_buckets, key_type
                    )

        return self.rows.mapInArrow(count_parcel_keys, _KEY_COUNTS_SCHEMA)


@dataclass(frozen=True)
class KeyCounts:
    """Partial key counts: ``rows`` with a ``parcel`` or relay id, a ``bucket``, and packed ``keys`` and ``counts``.

    When relays are used, ``relayed`` holds their input rows, and each relay queries ``fan_out`` buckets.
    """

    rows: DataFrame
    count_type: type
    relayed: DataFrame | None = None
    fan_out: int | None = None

    def totals(self) -> DataFrame:
        """Return one row per distinct 64-bit ``key``, with its ``bucket`` and its ``count`` in the corpus."""
        count_type = self.count_type

        def sum_counts(rows: pa.Table) -> pa.Table:
            keys, index = factorize(_unpack_values(rows["keys"], np.int64)[0])
            counts = np.bincount(
                index, _unpack_values(rows["counts"], count_type)[0]
            ).astype(np.int64)
            return pa.table(
                {
                    "bucket": pa.repeat(rows["bucket"][0], len(keys)),
                    "key": keys,
                    "count": counts,
                }
            )

        return self.rows.groupBy("bucket").applyInArrow(
            sum_counts, "bucket long, key long, count long"
        )

    def answer_from(self, table: DataFrame) -> DataFrame:
        """Return ``float64`` lookup results from ``table``, which has a ``value`` for each row of :meth:`totals`."""

        def look_up_values(requests: pa.Table, entries: pa.Table) -> pa.Table:
            keys, offsets = _unpack_values(requests["keys"], np.int64)
            index = factorize(np.concatenate([entries["key"].to_numpy(), keys]))[1][
                len(entries) :
            ]
            return _build_lookup_results(
                requests, entries["value"].to_numpy()[index], offsets
            )

        requests = self.rows.select("parcel", "bucket", "keys")
        entries = table.select("bucket", "key", "value")
        results = (
            requests.groupBy("bucket")
            .cogroup(entries.groupBy("bucket"))
            .applyInArrow(look_up_values, _LOOKUP_RESULTS_SCHEMA)
        )
        return self.hand_back(results, np.float64)

    def hand_back(self, answers: DataFrame, dtype: type) -> DataFrame:
        """Route ``answers``, the buckets' lookup results for :attr:`rows`, back to the requesting parcels."""

        def distribute_results(requests: pa.Table, relay_results: pa.Table) -> pa.Table:
            keys, offsets = _unpack_values(requests["keys"], np.uint64)
            return _build_lookup_results(
                requests, read_lookup_results(keys, relay_results, dtype), offsets
            )

        if self.relayed is None:
            return answers
        grouped_results = answers.withColumn(
            "range", F.expr(f"bucket div {self.fan_out}")
        ).groupBy("parcel", "range")
        return (
            self.relayed.groupBy("relay", "bucket")
            .cogroup(grouped_results)
            .applyInArrow(distribute_results, _LOOKUP_RESULTS_SCHEMA)
        )


def read_lookup_results(keys: np.ndarray, answers: pa.Table, dtype: type) -> np.ndarray:
    """Return the lookup result for each of ``keys``, which must be the keys extracted when the parcel was counted."""
    values, _ = _unpack_values(answers.sort_by("bucket")["answers"], dtype)
    return values[_factorize_in_bucket_order(keys)[1]]


def _factorize_in_bucket_order(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys, ordered so that buckets are contiguous for any bucket count, and each key's index."""
    distinct, index = factorize(keys)
    order = np.argsort(distinct * GOLDEN_RATIO_64)
    rank = np.empty(len(order), np.int32)
    rank[order] = np.arange(len(order))
    return distinct[order], rank[index]


def _partition_counts_by_bucket(
    requester_id: pa.Scalar,
    keys: np.ndarray,
    counts: np.ndarray,
    n_buckets: int,
    key_type: type,
) -> pa.RecordBatch:
    """Pack keys and counts into one row per bucket. The keys must already be in bucket order.

    Multiplying ``n_buckets`` by m splits each bucket into m.
    """
    buckets = ((keys * GOLDEN_RATIO_64 >> 32) * np.uint64(n_buckets) >> 32).view(
        np.int64
    )
    offsets = find_run_offsets(buckets)
    return pa.record_batch(
        {
            "parcel": pa.repeat(requester_id, len(offsets) - 1),
            "bucket": buckets[offsets[:-1]],
            "keys": _pack_values(keys.astype(key_type), offsets),
            "counts": _pack_values(counts, offsets),
        }
    )


def _build_lookup_results(
    requests: pa.Table, values: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            "parcel": requests["parcel"],
            "bucket": requests["bucket"],
            "answers": _pack_values(values, offsets),
        }
    )


def _pack_values(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return PackedTexts(values.view(np.uint8), offsets * values.itemsize).to_arrow()


def _unpack_values(
    column: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    rows = PackedTexts.of(column)
    return rows.data.view(dtype), rows.offsets // np.dtype(dtype).itemsize


def _compress(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _decompress(content: pa.BinaryScalar) -> pa.Table:
    return pa.ipc.open_stream(
        content.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
