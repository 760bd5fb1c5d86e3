"""Estimate document drift from a sample, without hashing the entire store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.text import fingerprint
from syncline.operators.accounts import get_linked_accounts
from syncline.operators.keyed import lookup
from syncline.sources.folders import staged
from syncline.sources.schemas import ACCOUNT_KEY, ACCOUNTS, DOCS
from syncline.sources.tables import Workspace

_SAMPLE_HASH_RANGE = 2**62


def drift_rate_estimate(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    sample_size: int = 5000,
    seed: int = 0
) -> DataFrame:
    """Estimate the fraction of linked accounts whose document does not match the hash in their note.

    The population is all accounts whose note contains a hash and references a stored document.
    Results for the sampled accounts are written to ``drift_sample``.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    docs = workspace.read(DOCS)
    links = (
        get_linked_accounts(workspace.read(ACCOUNTS))
        .select(*ACCOUNT_KEY, "doc_id", "old_hash")
        .dropna()
    )
    population = staged(lookup(links.distinct(), docs, ["doc_id"], "left_semi"))
    n_population = population.count()
    sample = sample_accounts(population, n_population, sample_size, seed)

    hashes = docs.join(sample, "doc_id", "left_semi").select(
        "doc_id", fingerprint("content").alias("doc_hash")
    )
    has_drifted = ~F.col("doc_hash").eqNullSafe(F.col("old_hash"))
    results = workspace.write(
        "drift_sample", sample.join(hashes, "doc_id").withColumn("drifted", has_drifted)
    )
    return results.agg(
        F.lit(n_population).cast("long").alias("n_population"),
        F.count("*").alias("n_sample"),
        F.avg(F.col("drifted").cast("double")).alias("est_share"),
    )


def sample_accounts(
    accounts: DataFrame, n_accounts: int, sample_size: int, seed: int
) -> DataFrame:
    """Draw a deterministic, uniform sample of ``sample_size`` from distinct accounts, without replacement.

    Selects the accounts with the lowest seeded hash of the account key. Hashes too high to be realistically
    selected are filtered out first, so only a small multiple of ``sample_size`` rows is sorted at any input size.
    """
    sample_hash = F.pmod(
        F.xxhash64(F.lit(seed), *ACCOUNT_KEY), F.lit(_SAMPLE_HASH_RANGE)
    )
    fraction = min(1.0, (2 * sample_size + 100) / max(n_accounts, 1))
    return (
        accounts.filter(sample_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(sample_hash, *ACCOUNT_KEY)
        .limit(sample_size)
    )
