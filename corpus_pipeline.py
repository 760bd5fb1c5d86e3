"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Run it as ``spark-submit corpus_pipeline.py INPUT OUTPUT``, where the input directory contains
``documents.parquet`` and ``benchmark.parquet``. Each stage takes the Spark session, the previous stage's
output and that directory. Stages never truncate long texts, preserve null ids and (unless noted) extra
columns, and return an empty DataFrame for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.llm.decontamination import drop_contaminated
from syncline.llm.line_chunks import drop_repeated_chunks
from syncline.llm.near_duplicates import drop_near_duplicates
from syncline.llm.quality import drop_low_quality
from syncline.llm.queries import read_corpus_table
from syncline.llm.shingles import SimilarityConfig
from syncline.llm.tokenization import encode_texts
from syncline.session import build_session
from syncline.sources.folders import scratch_space, staged


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or outliers within their language and source.

    Documents exactly at a threshold are kept. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping each in the document with the lowest id, and recompute ``n_chars``.

    A document is dropped if at least 75% of it appeared earlier: it is a near duplicate that the next stage
    could not detect from the remaining text. Null and empty texts are kept, as are duplicate rows, which
    count as one document.
    """
    deduped_df = drop_repeated_chunks(docs, stub_share=1 - SimilarityConfig().threshold)
    return deduped_df.withColumn("n_chars", F.length("text").cast("long"))


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster, plus all documents with no words.

    The 0.75 similarity threshold is inclusive. Duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``, verbatim or with different values.

    Match thresholds are inclusive. Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, ``n_tokens`` and the SHA-256 of the decoded text.

    A null text yields no tokens. Each duplicate row is encoded, and extra columns are dropped.
    """
    return encode_texts(docs, decode=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("ngram_jaccard_join", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run :data:`STAGES` on the documents in ``sf_dir``, materializing each result as Parquet on shared storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage_fn for _, stage_fn in STAGES)
    with scratch_space(spark) as materialize:
        for stage_fn in filter_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        return staged(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)
