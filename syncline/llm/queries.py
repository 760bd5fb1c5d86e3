"""Queries that run each corpus operator, with production settings, on a full table in an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.llm.decontamination import find_contamination
from syncline.llm.line_chunks import dedup_line_chunks
from syncline.llm.near_duplicates import similarity_classes
from syncline.llm.page_archives import archive_pages, summarize_archived_pages
from syncline.llm.ppm import score_texts
from syncline.llm.quality import evaluate_quality
from syncline.llm.repeated_passages import remove_repeated_passages
from syncline.llm.resampling import resample
from syncline.llm.secret_scan import PATTERNS, scan_secrets
from syncline.llm.tokenization import encode_texts
from syncline.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from syncline.llm.warc import read_archives
from syncline.llm.whitening import fit_whitening, whiten
from syncline.llm.winnowing import fingerprint_texts
from syncline.sources.folders import create_scratch_folder

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Read all columns of the ``documents``, ``pages``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(f"{input_dir}/{table_name}.parquet")


def secret_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's secrets: match counts per pattern, a digest of those matches, and all spans."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scan_secrets(read_corpus_table(spark, input_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def contamination_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each document contains benchmark items, with their count and ids."""
    docs, benchmark = (
        read_corpus_table(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("item_ids").cast("long").alias("n_items"),
        "n_matched_tokens",
        "reparameterised",
        F.array_join(F.col("item_ids").cast("array<string>"), ",").alias("items"),
    )


def repeated_passage_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many bytes of each document are in repeated 400-byte substrings, with a digest of the rest."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, input_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate class (Jaccard similarity >= 0.75 on five-word shingles)."""
    return similarity_classes(read_corpus_table(spark, input_dir, "documents"))


def language_model_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with PPM and unigram models, trained with a seventh of the documents held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(
        read_corpus_table(spark, input_dir, "documents"), trains=~held_out
    )
    return scores.withColumn("trains", ~F.col("trains")).withColumnRenamed(
        "trains", "held_out"
    )


def line_deduplicated_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's text without the line chunks that appear earlier in the corpus."""
    return dedup_line_chunks(read_corpus_table(spark, input_dir, "documents"))


def archive_round_trip(
    spark: SparkSession, input_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive every page (to a scratch folder by default), then read back and summarize each record."""
    archive_dir = archive_dir or create_scratch_folder(spark)
    archive_pages(read_corpus_table(spark, input_dir, "pages"), archive_dir)
    return summarize_archived_pages(read_archives(spark, archive_dir))


def token_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's BPE token count, with digests of the token ids and the decoded bytes."""
    return encode_texts(
        read_corpus_table(spark, input_dir, "documents"), decode=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Classify each page's URL with the five URL rules, falling back to models trained on their labels."""
    return classify_urls(read_corpus_table(spark, input_dir, "pages"), URL_RULES)


def quality_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's basic counts, quality verdict and outlier distance within its language and source."""
    return evaluate_quality(read_corpus_table(spark, input_dir, "documents"))


def importance_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if it is in the 5% sample."""
    return resample(
        *(
            read_corpus_table(spark, input_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def document_fingerprints(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's winnowed hashes of five-word shingles, with their positions."""
    return fingerprint_texts(read_corpus_table(spark, input_dir, "documents")).select(
        "doc_id", "fingerprint"
    )


def whitened_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Project each valid embedding onto the top 16 principal components, scaled to unit variance."""
    embeddings = read_corpus_table(spark, input_dir, "embeddings")
    return whiten(embeddings, fit_whitening(embeddings)).select("vec_id", "whitened")


REPORTS = (
    secret_report,
    contamination_report,
    repeated_passage_report,
    near_duplicate_classes,
    language_model_scores,
    line_deduplicated_texts,
    archive_round_trip,
    token_report,
    url_verdicts,
    quality_report,
    importance_sample,
    document_fingerprints,
    whitened_embeddings,
)
