"""Registry of the jobs that can be run by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetloom.catalog import releases, serving, steps, sync
from fleetloom.ingest import loads, sheets
from fleetloom.mart import (
    build,
    corrections,
    extracts,
    history,
    named_view,
    publishing,
    store,
)
from fleetloom.models import early_return, forecast, maintenance_risk, usage
from fleetloom.plans import changes, rollout
from fleetloom.quality import coverage, deliveries, identity, validation
from fleetloom.reports import (
    assignments,
    customers,
    estimates,
    fleet,
    maintenance,
    movements,
    uptime,
)
from fleetloom.streaming import pushes, snapshots, vehicles
from fleetloom.views import access, folder, lineage, references

Job = Callable[..., DataFrame]


def _index_by_name(*jobs: Job) -> dict[str, Job]:
    return {job.__name__: job for job in jobs}


# Each job takes a SparkSession and a data directory; all other arguments have defaults.
JOBS = _index_by_name(
    build.vehicle_mart,
    build.vehicle_mart_latest_day,
    store.vehicle_mart_incremental,
    store.vehicle_mart_backfill_restart,
    corrections.vehicle_mart_sheet_correction,
    corrections.vehicle_mart_history_correction,
    publishing.vehicle_mart_nightly_publish,
    named_view.vehicle_mart_named_view,
    history.historic_vehicle_assignment,
    history.operator_count_periods,
    history.vehicle_day_spine,
    history.assignment_days,
    extracts.snapshot_locations,
    extracts.customer_segments,
    extracts.last_known_customer,
    extracts.product_family,
    extracts.product_and_sku,
    extracts.fleet_groups,
    extracts.vehicle_identity_and_age,
    extracts.uptime_flags,
    extracts.lifecycle_flags,
    loads.snapshot_load_merge,
    loads.assignment_upsert,
    sheets.location_sheet_ingest,
    sheets.customer_sheet_ingest,
    validation.source_quality_report,
    coverage.mart_row_reconciliation,
    coverage.unmapped_values,
    coverage.snapshot_gaps,
    coverage.snapshot_assignment_mismatch,
    deliveries.snapshot_load_audit,
    identity.vehicle_identity_clusters,
    identity.borrowed_customers,
    uptime.customer_uptime_weekly,
    uptime.rolling_uptime_by_country,
    uptime.true_uptime_region_rollup,
    uptime.uptime_by_model_and_age,
    fleet.fleet_composition_daily,
    fleet.finance_month_end_stock,
    fleet.group_hierarchy_rollup,
    fleet.approx_vehicle_age_quantiles,
    movements.status_spells,
    movements.fleet_group_transitions,
    movements.fleet_mix_projection,
    maintenance.maintenance_turnaround,
    maintenance.top_downtime_vehicles,
    customers.vehicles_moved_b2b_monthly,
    customers.customer_fleet_flows,
    customers.write_off_attribution,
    customers.sale_expiry_reclassification,
    estimates.approx_active_contacts,
    estimates.approx_heavy_customers,
    assignments.operator_changes_by_vehicle,
    assignments.assignment_overlap_periods,
    assignments.vehicle_utilisation,
    assignments.contact_peak_fleet,
    assignments.contact_retention_cohorts,
    assignments.assignment_survival,
    maintenance_risk.maintenance_risk_model,
    early_return.early_return_model,
    forecast.assigned_fleet_forecast,
    usage.vehicle_usage_clusters,
    folder.sql_folder_scan,
    folder.folder_rule_violations,
    references.view_dependencies,
    references.broken_references,
    references.cross_location_references,
    references.object_usage,
    references.grant_audit,
    access.effective_table_access,
    lineage.view_lineage_closure,
    lineage.view_cycles,
    changes.sync_dry_run,
    changes.view_plan,
    changes.inventory_summary,
    rollout.view_deploy_order,
    rollout.sync_drop_impact,
    sync.catalog_sync,
    sync.catalog_sync_restart,
    steps.view_deploy,
    steps.orphan_view_cleanup,
    steps.view_authorisation,
    steps.removed_dataset_cleanup,
    serving.folder_views_evaluate,
    releases.catalog_sync_serve,
    releases.release_data_diff,
    snapshots.stream_snapshot_enrichment,
    snapshots.stream_daily_uptime,
    vehicles.stream_latest_vehicle_state,
    vehicles.stream_last_known_customer,
    vehicles.stream_maintenance_alerts,
    vehicles.stream_assignment_confirmation,
    pushes.stream_push_sync,
)

# Each stream takes a SparkSession, a landing directory and a store, and processes new files.
STREAMS = _index_by_name(
    snapshots.follow_enrichment,
    snapshots.follow_daily_uptime,
    vehicles.follow_vehicle_state,
    vehicles.follow_last_known_customer,
    vehicles.follow_maintenance_alerts,
    vehicles.follow_assignment_confirmation,
    pushes.follow_pushes,
)

# Services operate on a store that persists across runs.
SERVICES = _index_by_name(
    publishing.publish_night, publishing.published_mart, serving.serve_view
)
