"""End-to-end sync job: poll, build and handle endpoint requests, update notes and publish links."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from syncline.functions.notes import extract_doc_id
from syncline.operators.changes import build_requests, write_back_notes
from syncline.operators.keyed import lookup
from syncline.operators.store import build_responses, route_requests, store_checksum
from syncline.plans.documents.publish import export_documents
from syncline.plans.sync.passes import SyncPass, open_state, plan_pass
from syncline.settings import EXAMPLE_LINK_BASE, endpoint_secret, require_settings
from syncline.sources.folders import staged
from syncline.sources.schemas import ACCOUNT_KEY, DOCS, REQUEST_ORDER
from syncline.sources.wire import read_requests, request_body, add_secret


def sync_and_serve(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    link_base: str = EXAMPLE_LINK_BASE,
    secret: str | None = None,
) -> DataFrame:
    """Run a sync pass using the endpoint's wire format, publish the store, and return each link's content.

    ``is_current`` is true if the served content matches the account's content, and null for skipped accounts.
    Writes ``requests``, ``responses``, ``outcomes``, ``docs``, ``accounts`` and ``published``.
    """
    require_settings(link_base=link_base)
    secret = endpoint_secret(secret)
    workspace = open_state(spark, input_dir, output_dir)
    old_docs = workspace.read(DOCS)
    plan = staged(plan_pass(workspace).withColumn("cycle", store_checksum(old_docs)))
    bodies = build_requests(plan, F.col("cycle")).select(
        *ACCOUNT_KEY, *REQUEST_ORDER, request_body().alias("body")
    )
    requests = workspace.write("requests", bodies)

    requests_with_secret = requests.select(
        *REQUEST_ORDER, add_secret("body", secret).alias("body")
    )
    routed = staged(route_requests(read_requests(requests_with_secret), secret))
    responses = workspace.write(
        "responses", build_responses(routed, old_docs, link_base), "json"
    )

    sync_pass = SyncPass(workspace)
    account_responses = responses.join(
        requests.select("request_id", *ACCOUNT_KEY), "request_id"
    )
    outcomes = sync_pass.record(write_back_notes(plan, account_responses, link_base))
    sync_pass.write_documents(routed)
    sync_pass.finish()
    published = export_documents(workspace, link_base)

    links = outcomes.select(*ACCOUNT_KEY, extract_doc_id("note").alias("doc_id"))
    served = lookup(
        links, published.select("doc_id", F.col("content").alias("served")), ["doc_id"]
    )
    is_current = F.when(
        F.col("content").isNotNull(), F.col("served").eqNullSafe(F.col("content"))
    )
    comparison = served.join(plan.select(*ACCOUNT_KEY, "content"), list(ACCOUNT_KEY))
    return comparison.select(*ACCOUNT_KEY, "served", is_current.alias("is_current"))
