"""Adaptive poll intervals based on each account's content change rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.text import digest
from syncline.functions.times import DAY, SECOND, micros_between
from syncline.operators.accounts import has_subscription_url, with_check_interval
from syncline.operators.keyed import lookup
from syncline.operators.polls import has_changed, poll_history
from syncline.settings import PAUSE_PER_ACCOUNT_S
from syncline.sources.folders import staged
from syncline.sources.schemas import ACCOUNT_KEY, ACCOUNTS, FETCHES, ORIGINS
from syncline.sources.tables import Workspace

SECONDS_PER_DAY = DAY // SECOND


def adaptive_poll_schedule(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    stale_share: float = 0.01,
    max_interval_s: int = 6 * 3600,
) -> DataFrame:
    """Compute each account's longest poll interval that limits document staleness to ``stale_share`` of the time.

    Content that changes at rate r and is polled every T is stale for about r*T/2 of the time. The
    fixed cycle length, ``fixed_interval_s``, is both the minimum interval and the default for accounts
    without history. Accounts without a URL get a null interval. Writes ``poll_schedule``.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    accounts = staged(
        workspace.read(ACCOUNTS)
        .select(*ACCOUNT_KEY, has_subscription_url().alias("has_url"))
        .distinct()
    )
    account_counts = with_check_interval(
        accounts.groupBy("origin").count(), workspace.read(ORIGINS)
    )
    fixed_intervals = account_counts.select(
        "origin",
        (PAUSE_PER_ACCOUNT_S * F.col("count") + F.col("check_interval")).alias(
            "fixed_interval_s"
        ),
    )
    account_rates = lookup(accounts, fixed_intervals, ["origin"]).join(
        estimate_change_rates(workspace.read(FETCHES)), list(ACCOUNT_KEY), "left"
    )

    fixed_interval = F.col("fixed_interval_s")
    rate = F.col("changes_per_day")
    target_interval = F.when(
        rate.isNotNull(),
        F.least(
            F.floor(2 * stale_share * SECONDS_PER_DAY / rate), F.lit(max_interval_s)
        ),
    )
    poll_interval = F.when(
        F.col("has_url"), F.greatest(target_interval, fixed_interval)
    )
    schedule = account_rates.fillna({"n_compared": 0, "n_changes": 0}).select(
        *ACCOUNT_KEY,
        "n_compared",
        "n_changes",
        rate,
        fixed_interval,
        poll_interval.alias("poll_interval_s"),
        (1 - F.try_divide(fixed_interval, poll_interval)).alias("saved_share"),
    )
    return workspace.write("poll_schedule", schedule)


def estimate_change_rates(fetches: DataFrame) -> DataFrame:
    """Estimate each account's ``changes_per_day``, or null if no time has elapsed between its polls.

    Polling detects at most one change per interval. The estimator from Cho and Garcia-Molina,
    "Estimating Frequency of Change" (2003), corrects for this bias. A pseudo-count of 0.5 changes
    is added so that a short history without changes does not produce a zero rate.
    """
    poll_pairs = poll_history(fetches, text=digest("content")).dropna(
        subset="previous_text"
    )
    n_compared = F.count("*")
    n_changes = F.count_if(has_changed("text"))
    changes_per_poll = -F.log((n_compared - n_changes + 0.5) / (n_compared + 1))
    days_per_poll = F.avg(micros_between("previous_fetched_at", "fetched_at")) / DAY
    return poll_pairs.groupBy(*ACCOUNT_KEY).agg(
        n_compared.alias("n_compared"),
        n_changes.alias("n_changes"),
        F.try_divide(changes_per_poll, days_per_poll).alias("changes_per_day"),
    )
