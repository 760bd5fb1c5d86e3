"""Ingest raw listings and user exports into account tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.names import build_qualified_name
from syncline.functions.text import null_to_empty
from syncline.operators.accounts import (
    resolve_urls,
    add_skip_reason,
    union_origins,
    upsert_accounts,
)
from syncline.operators.keyed import flag_matches
from syncline.plans.sync.passes import open_state
from syncline.settings import require_settings
from syncline.sources.exports import read_export, read_export_folders
from syncline.sources.folders import staged
from syncline.sources.listings import (
    count_users,
    decode_listings,
    valid_listings,
    latest_listings,
    listed_users,
    explode_users,
    rejected_listings,
)
from syncline.sources.schemas import ACCOUNT_KEY, ACCOUNTS, LISTINGS, ORIGINS
from syncline.sources.tables import Workspace, cached, read_table


def listing_ingest(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode each valid listing's user array into typed rows, annotated with a ``skip_reason``.

    Writes ``listing_rows``; failed and malformed listings go to ``quarantined_listings``.
    """
    workspace = Workspace(spark, input_dir, output_dir)
    with cached(decode_listings(workspace.read(LISTINGS))) as decoded:
        listing_rows = add_skip_reason(explode_users(decoded)).select(
            "listing_id",
            "element_no",
            "origin",
            "listed_at",
            "username",
            "subscription_url",
            "note",
            "skip_reason",
        )
        listing_rows, _ = workspace.write_together(
            listing_rows=listing_rows, quarantined_listings=rejected_listings(decoded)
        )
    return listing_rows


def count_accounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the users in each configured origin's latest listing, before any filtering."""
    counts = count_users(
        decode_listings(latest_listings(read_table(spark, input_dir, LISTINGS)))
    )
    origins = read_table(spark, input_dir, ORIGINS).select("origin")
    return origins.join(counts, "origin", "left").fillna(
        {"listing_state": "none", "n": 0}
    )


def stack_account_exports(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    exports: Mapping[str, str] | None = None,
    *,
    exports_dir: str | None = None,
) -> DataFrame:
    """Upsert per-server user exports into ``accounts`` and return the table with ``url`` and store ``name`` added.

    ``exports`` maps server names to paths, and ``exports_dir`` contains one ``origin=NAME`` partition per server;
    pass either or both. Exported accounts overwrite matching rows in the output directory and other rows are
    preserved, so reloading the same exports adds no rows.
    """
    require_settings(exports_dir=exports_dir or exports or None)
    workspace = open_state(spark, input_dir, output_dir)
    export_dfs = [
        read_export(spark, path, origin) for origin, path in (exports or {}).items()
    ]
    export_dfs += [read_export_folders(spark, exports_dir)] if exports_dir else []
    existing_accounts = read_table(
        spark, workspace.output_dir, ACCOUNTS, missing_ok=True
    )
    accounts = workspace.write(
        ACCOUNTS.name, upsert_accounts(existing_accounts, union_origins(export_dfs))
    )
    with_urls = resolve_urls(accounts, workspace.read(ORIGINS))
    return with_urls.select(
        *ACCOUNTS.columns, "url", build_qualified_name().alias("name")
    )


def merge_account_sources(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each origin's latest valid listing into the account table without deleting any accounts.

    ``change`` is ``inserted``, ``updated``, ``same``, ``missing`` (absent from the listing), or ``unlisted``
    (the origin has no valid listing). Writes ``account_changes`` and ``accounts``.
    """
    workspace = open_state(spark, input_dir, output_dir)
    values = F.struct("subscription_url", "note")
    stored, listed = F.col("stored"), F.col("listed")
    url_differs = null_to_empty(stored["subscription_url"]) != null_to_empty(
        listed["subscription_url"]
    )
    note_differs = null_to_empty(stored["note"]) != null_to_empty(listed["note"])
    change_type = (
        F.when(stored.isNull(), "inserted")
        .when(
            listed.isNull(),
            F.when(F.col("has_listing"), "missing").otherwise("unlisted"),
        )
        .when(url_differs | note_differs, "updated")
        .otherwise("same")
    )
    accounts = (
        workspace.read(ACCOUNTS).distinct().select(*ACCOUNT_KEY, values.alias("stored"))
    )
    listings = staged(latest_listings(valid_listings(workspace.read(LISTINGS))))
    joined = accounts.join(
        listed_users(listings).select(*ACCOUNT_KEY, values.alias("listed")),
        list(ACCOUNT_KEY),
        "full",
    )
    resolved = flag_matches(joined, listings, ["origin"], "has_listing").withColumn(
        "kept", F.coalesce(listed, stored)
    )
    merged = workspace.write(
        "account_changes",
        resolved.select(*ACCOUNT_KEY, "kept.*", change_type.alias("change")),
    )
    workspace.write(ACCOUNTS.name, merged.select(ACCOUNTS.columns))
    return merged
