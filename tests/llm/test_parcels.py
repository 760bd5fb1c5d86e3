"""Tests for corpus-wide count lookups, using direct aggregation and two-stage aggregation through relays."""

import random
from collections import Counter
from math import isqrt

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from syncline.llm import parcels
from syncline.llm.near_duplicates import similarity_classes
from syncline.llm.parcels import ParcelTable, read_lookup_results
from syncline.llm.ppm import score_texts
from syncline.llm.repeated_passages import remove_repeated_passages
from syncline.sources.folders import staged
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, sort_rows, random_text
from tests.support import collect_sorted_rows


def test_two_stage_aggregation_is_exact_and_limits_hot_key_skew(spark, monkeypatch):
    def extract_keys(parcel):
        return np.array(" ".join(parcel["text"].to_pylist()).split(), np.uint64), None

    def with_counts(parcel, lookup_results):
        keys, _ = extract_keys(parcel)
        return pa.table(
            {
                "key": keys.view(np.int64),
                "n": read_lookup_results(keys, lookup_results, np.uint32).astype(
                    np.int64
                ),
            }
        )

    rng = random.Random(1)
    key_lists = [[7, *rng.choices(range(20_000), k=200)] for _ in range(150)]
    docs = make_documents_df(
        spark,
        [(n, " ".join(map(str, keys))) for n, keys in enumerate([*key_lists, []])],
    )
    parcel_table = ParcelTable.pack(docs, staged, 1)
    counts = Counter(key for keys in key_lists for key in keys)

    def max_group_size(df, *group_columns):
        return df.groupBy(*group_columns).count().agg(F.max("count")).first()[0]

    assert max_group_size(parcel_table.tally(extract_keys).rows, "bucket") == len(
        key_lists
    )
    monkeypatch.setattr(parcels, "MAX_DIRECT_PARCELS", 0)
    partial_counts = parcel_table.tally(extract_keys)
    assert max(
        max_group_size(partial_counts.rows, "bucket"),
        max_group_size(partial_counts.relayed, "relay", "bucket"),
    ) < 2 * isqrt(len(key_lists))
    assert dict(collect_sorted_rows(partial_counts.totals(), "key", "count")) == counts
    result = parcel_table.with_rows(
        parcel_table.frequencies(extract_keys), with_counts, "key long, n long"
    )
    assert collect_sorted_rows(result) == sort_rows(
        (key, counts[key]) for key in counts.elements()
    )


@pytest.mark.parametrize(
    "operator",
    [
        similarity_classes,
        remove_repeated_passages,
        lambda docs, parcel_bytes: score_texts(
            docs, F.col("doc_id") % 3 != 0, parcel_bytes=parcel_bytes
        ),
    ],
)
def test_two_stage_aggregation_matches_direct_aggregation(spark, monkeypatch, operator):
    rng = random.Random(2)
    texts = [random_text(rng, 8) for _ in range(20)]
    docs = make_documents_df(
        spark,
        list(
            enumerate(
                [*texts, *(f"{text} more" for text in texts[::3]), *EDGE_CASE_TEXTS]
            )
        ),
    )
    direct_result = collect_sorted_rows(operator(docs, parcel_bytes=2000))
    monkeypatch.setattr(parcels, "MAX_DIRECT_PARCELS", 0)
    assert collect_sorted_rows(operator(docs, parcel_bytes=2000)) == direct_result
