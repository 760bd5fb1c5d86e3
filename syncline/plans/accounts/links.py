"""Find accounts related by shared usernames, documents or URLs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.operators.accounts import extract_state, resolve_urls
from syncline.operators.components import connected_components
from syncline.operators.keyed import lookup
from syncline.sources.folders import Stage, scratch_space, staged
from syncline.sources.schemas import ACCOUNT_KEY, ACCOUNTS, ORIGINS
from syncline.sources.tables import read_table


def usernames_across_origins(spark: SparkSession, input_dir: str) -> DataFrame:
    """List usernames found on multiple origins; ``clash`` flags those whose accounts share a document."""
    accounts = (
        extract_state(read_table(spark, input_dir, ACCOUNTS))
        .select(*ACCOUNT_KEY, "doc_id")
        .distinct()
    )
    return (
        accounts.groupBy("username")
        .agg(
            F.count("*").alias("n_origins"),
            F.count("doc_id").alias("n_linked"),
            F.count_distinct("doc_id").alias("n_docs"),
        )
        .filter(F.col("n_origins") > 1)
        .withColumn("clash", F.col("n_docs") < F.col("n_linked"))
    )


def linked_account_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group accounts into connected components by shared URLs and documents.

    Accounts in a group must be reset or migrated together. Each group is identified by its minimum account key.
    """
    accounts = read_table(spark, input_dir, ACCOUNTS).distinct()
    with_urls = extract_state(
        resolve_urls(accounts, read_table(spark, input_dir, ORIGINS))
    )
    with scratch_space(spark) as stage:
        members = staged(
            _label_groups(stage(with_urls.select(*ACCOUNT_KEY, "url", "doc_id")), stage)
        )
    groups = members.groupBy("label").agg(
        F.min(F.struct(*ACCOUNT_KEY)).alias("least"), F.count("*").alias("group_size")
    )
    return lookup(members, groups, ["label"]).select(
        *ACCOUNT_KEY,
        F.col("least.origin").alias("group_origin"),
        F.col("least.username").alias("group_username"),
        "group_size",
    )


def _label_groups(accounts: DataFrame, stage: Stage) -> DataFrame:
    """Assign each account the ``label`` of its connected component.

    Graph nodes are URLs, not accounts. Each document is represented by the minimum URL of the accounts
    that reference it, so only documents shared across URLs produce edges to iterate over.
    """
    min_urls = (
        accounts.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.min("url").alias("anchor"))
    )
    with_min_urls = lookup(accounts, min_urls, ["doc_id"])
    roots = connected_components(with_min_urls.select("url", "anchor").dropna(), stage)
    with_roots = lookup(
        with_min_urls.withColumn("node", F.coalesce("url", "anchor")), roots, ["node"]
    )
    label = F.coalesce(
        F.concat(F.lit("url "), F.coalesce("root", "node")),
        F.concat(F.lit("document "), "doc_id"),
        F.concat_ws(" ", F.lit("account"), F.hex("origin"), "username"),
    )
    return with_roots.select(*ACCOUNT_KEY, label.alias("label"))
