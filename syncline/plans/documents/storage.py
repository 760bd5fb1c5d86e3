"""Storage usage reports for the document store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.text import byte_length, digest, null_to_empty
from syncline.operators.accounts import get_linked_accounts, get_referenced_doc_ids
from syncline.operators.keyed import lookup, flag_matches
from syncline.sources.folders import staged
from syncline.sources.schemas import ACCOUNTS, DOCS
from syncline.sources.tables import read_table

NO_OWNER = "(none)"


def duplicate_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group untrashed documents with identical title and content, and select a canonical document per group.

    The canonical document has the lowest ID referenced by a note, or the lowest ID if none is referenced.
    """
    active_docs = read_table(spark, input_dir, DOCS).filter(
        ~F.col("trashed") & F.col("content").isNotNull()
    )
    referenced_ids = get_referenced_doc_ids(read_table(spark, input_dir, ACCOUNTS))
    docs = active_docs.select("doc_id", "title", digest("content").alias("text"))
    docs = staged(flag_matches(docs, referenced_ids, ["doc_id"], "is_named"))
    canonical_id = F.coalesce(
        F.min(F.when(F.col("is_named"), F.col("doc_id"))), F.min("doc_id")
    )
    groups = docs.groupBy("text", "title").agg(
        canonical_id.alias("keeper_id"), F.count("*").alias("group_size")
    )
    duplicates = lookup(
        docs, groups.filter(F.col("group_size") > 1), ["text", "title"], "inner"
    )
    return duplicates.select("doc_id", "title", "is_named", "keeper_id", "group_size")


def storage_by_origin(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate storage usage, attributing each document to the minimum origin that references it, or ``(none)``."""
    links = get_linked_accounts(read_table(spark, input_dir, ACCOUNTS))
    owners = links.groupBy("doc_id").agg(F.min("origin").alias("owner"))
    trashed = F.col("trashed")
    n_bytes = F.col("n_bytes")
    doc_sizes = read_table(spark, input_dir, DOCS).select(
        "doc_id", trashed, byte_length(null_to_empty("content")).alias("n_bytes")
    )
    usage = staged(
        doc_sizes.join(owners, "doc_id", "left")
        .fillna({"owner": NO_OWNER})
        .groupBy("owner")
        .agg(
            F.count("*").alias("n_docs"),
            F.count_if(trashed).alias("n_trashed"),
            F.sum(F.when(trashed, 0).otherwise(n_bytes)).alias("live_bytes"),
            F.sum(F.when(trashed, n_bytes).otherwise(0)).alias("trashed_bytes"),
        )
    )
    return usage.withColumn(
        "live_share",
        F.try_divide("live_bytes", usage.select(F.sum("live_bytes")).scalar()),
    )
