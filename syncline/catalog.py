"""Registry of the jobs exposed by the CLI."""

from syncline.plans.accounts import history, ingest, links, notes
from syncline.plans.documents import audits, publish, sampling, served, storage, upkeep
from syncline.plans.endpoint import replay, routing, traffic
from syncline.plans.live import delivery, polling
from syncline.plans.logs import cycles, events
from syncline.plans.models import clusters, prediction, schedule
from syncline.plans.polls import changes, contents, diffs, health
from syncline.plans.stages import store, sync
from syncline.plans.sync import backfill, cycle, latest, outbox, preview, reset, serve
from syncline.streaming import (
    alerts,
    directory,
    endpoint,
    feed,
    listed,
    provenance,
    service,
    sessions,
)

JOBS = (
    preview.sync_plan,
    preview.sync_report,
    preview.cycle_call_budget,
    cycle.sync_cycle,
    cycle.sync_document_store,
    cycle.sync_resume_after_stop,
    cycle.sync_until_stable,
    latest.refresh_latest_fetches,
    outbox.request_outbox,
    outbox.write_back_notes,
    outbox.store_refusals,
    outbox.stranded_documents,
    serve.sync_and_serve,
    backfill.sync_backfill,
    reset.rehearse_reset,
    reset.clear_notes,
    reset.reset_and_resync,
    routing.request_routing,
    routing.request_log_responses,
    replay.request_log_replay,
    replay.documents_as_of,
    replay.request_log_compaction,
    replay.document_versions,
    traffic.store_daily_load,
    traffic.hot_documents,
    traffic.repeated_creates,
    ingest.listing_ingest,
    ingest.count_accounts,
    ingest.stack_account_exports,
    ingest.merge_account_sources,
    history.account_churn,
    history.account_history,
    history.poll_coverage,
    links.usernames_across_origins,
    links.linked_account_groups,
    notes.note_state,
    notes.free_text_backup,
    notes.link_base_migration,
    notes.note_recovery,
    audits.broken_links,
    audits.contested_documents,
    audits.drifted_documents,
    audits.title_audit,
    audits.departed_account_documents,
    served.served_text_history,
    sampling.drift_rate_estimate,
    storage.duplicate_documents,
    storage.storage_by_origin,
    upkeep.orphan_document_cleanup,
    upkeep.retired_origin_cleanup,
    upkeep.broken_link_repair,
    upkeep.wrong_text_repair,
    publish.publish_documents,
    changes.change_feed,
    changes.top_writing_accounts,
    changes.flapping_accounts,
    changes.mass_change_hours,
    changes.fingerprint_collisions,
    diffs.cosmetic_changes,
    diffs.content_line_diffs,
    contents.current_contents,
    contents.content_versions,
    contents.shared_contents,
    contents.distinct_contents_estimate,
    contents.publish_lag,
    health.fetch_health,
    health.fetch_quantiles,
    health.fetch_outages,
    health.stale_accounts,
    events.log_ingest,
    events.log_troubleshooting,
    events.unfinished_writes,
    cycles.crash_loops,
    cycles.cycle_periods,
    cycles.cycle_period_model,
    prediction.change_prediction,
    prediction.fetch_failure_prediction,
    clusters.origin_health_clusters,
    schedule.adaptive_poll_schedule,
    sync.listed_elements,
    sync.screened_accounts,
    sync.resolved_urls,
    sync.usable_contents,
    sync.content_fingerprints,
    sync.account_contents,
    sync.listed_decisions,
    sync.pass_requests,
    store.decoded_requests,
    store.store_after_creates,
    store.store_after_updates,
    store.store_after_deletes,
    service.sync_service_stream,
    listed.sync_from_listings_stream,
    listed.service_report_stream,
    endpoint.request_endpoint_stream,
    feed.change_feed_stream,
    directory.account_directory_stream,
    alerts.fetch_failure_windows_stream,
    alerts.rejected_requests_stream,
    sessions.service_sessions_stream,
    provenance.create_provenance_stream,
    polling.live_panel_poll,
    delivery.live_store_delivery,
    delivery.live_note_reset,
)
