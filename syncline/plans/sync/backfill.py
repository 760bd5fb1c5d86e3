"""Backfill from the recorded poll history in a single job instead of one sync pass per poll."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.calls import is_usable_response
from syncline.functions.text import digest, fingerprint
from syncline.operators.accounts import extract_state
from syncline.operators.changes import OUTCOME_COUNTS, POLL_OUTCOMES, was_written
from syncline.operators.keyed import lookup, flag_matches
from syncline.operators.timeline import Timeline, analyse_timelines
from syncline.plans.sync.passes import SyncPass, open_state
from syncline.settings import EXAMPLE_LINK_BASE
from syncline.sources.fetches import distinct_contents
from syncline.sources.schemas import ACCOUNT_KEY, ACCOUNTS, DOCS, FETCH_ORDER, FETCHES


def sync_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    link_base: str = EXAMPLE_LINK_BASE,
) -> DataFrame:
    """Replay all recorded polls in time order, starting from the stored notes, and count outcomes per account.

    Writes ``poll_outcomes``, then ``docs`` and ``accounts`` with the state after each account's last write.
    """
    workspace = open_state(spark, input_dir, output_dir)
    fetches = workspace.read(FETCHES)
    accounts = extract_state(workspace.read(ACCOUNTS).distinct())
    polls = workspace.write(
        "poll_outcomes", compute_poll_outcomes(fetches, accounts, workspace.read(DOCS))
    )
    totals = polls.groupBy(*ACCOUNT_KEY).agg(
        *(
            F.count_if(F.col("outcome") == outcome).alias(f"n_{outcome}")
            for outcome in POLL_OUTCOMES
        ),
        F.max(F.when(was_written(), F.struct(*FETCH_ORDER, "new_hash", "text"))).alias(
            "last_write"
        ),
    )
    accounts_with_totals = accounts.join(totals, list(ACCOUNT_KEY), "left").fillna(
        0, OUTCOME_COUNTS
    )
    outcomes = SyncPass(workspace).run(
        _plan_last_writes(accounts_with_totals, fetches), link_base
    )
    return outcomes.select(
        *ACCOUNT_KEY,
        *OUTCOME_COUNTS,
        F.coalesce("new_hash", "old_hash").alias("final_hash"),
    )


def compute_poll_outcomes(
    fetches: DataFrame, accounts: DataFrame, docs: DataFrame
) -> DataFrame:
    """Compute the ``outcome`` of each distinct poll of ``accounts``, which must include their initial state.

    No sequential replay is needed. Writes to a dangling document ID always fail, so that account keeps
    the hash in its note. For any other account, the hash after a usable poll is the hash of that poll.
    """
    new_hash = F.col("new_hash")
    previous_hash = F.col("previous_hash")

    def add_previous_hash(df: DataFrame, timeline: Timeline) -> DataFrame:
        flagged = df.withColumn("usable", new_hash.isNotNull())
        return timeline.within("usable").distinct(
            flagged, previous={"previous_hash": new_hash}
        )

    content = F.when(is_usable_response(), F.col("body"))
    hashed = fetches.select(
        *ACCOUNT_KEY,
        *FETCH_ORDER,
        fingerprint(content).alias("new_hash"),
        digest(content).alias("text"),
    )
    initial_state = flag_matches(
        accounts.select(*ACCOUNT_KEY, "doc_id", "old_hash"),
        docs,
        ["doc_id"],
        "in_store",
    )
    polls = lookup(
        analyse_timelines(hashed, ACCOUNT_KEY, FETCH_ORDER, add_previous_hash),
        initial_state,
        ACCOUNT_KEY,
        "inner",
    )

    is_dangling = F.col("doc_id").isNotNull() & ~F.col("in_store")
    outcome = (
        F.when(new_hash.isNull(), "skipped")
        .when(F.col("doc_id").isNull() & previous_hash.isNull(), "created")
        .when(
            new_hash == F.coalesce(F.when(~is_dangling, previous_hash), "old_hash"),
            "unchanged",
        )
        .when(is_dangling, "update_failed")
        .otherwise("updated")
    )
    return polls.select(
        *ACCOUNT_KEY, *FETCH_ORDER, "new_hash", "text", outcome.alias("outcome")
    )


def _plan_last_writes(accounts_with_totals: DataFrame, fetches: DataFrame) -> DataFrame:
    """Plan a single pass that stores the content of each ``last_write``, giving the net effect of all polls."""
    decision = F.when(F.col("n_created") > 0, "create").when(
        F.col("n_updated") > 0, "update"
    )
    plan = accounts_with_totals.select("*", "last_write.*").withColumn(
        "decision", decision.otherwise("unchanged")
    )
    return lookup(plan.drop("last_write"), distinct_contents(fetches), ["text"])
