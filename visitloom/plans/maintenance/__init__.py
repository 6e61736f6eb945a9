"""Jobs that load, merge and refresh stored tables. All are safe to rerun after an interruption."""

from visitloom.plans.maintenance.daily_append import appointment_daily_append
from visitloom.plans.maintenance.extracts import extract_ingest
from visitloom.plans.maintenance.facts import visit_fact_build
from visitloom.plans.maintenance.merges import (
    appointment_merge,
    dim_patient_history,
    encounter_dedup,
    visit_totals_change_log,
)
from visitloom.plans.maintenance.refresh import (
    mart_incremental_refresh,
    profile_incremental_refresh,
    visit_totals_incremental_refresh,
)
from visitloom.plans.maintenance.runs import mart_run_history
from visitloom.plans.maintenance.snapshots import monthly_snapshot_backfill

__all__ = [
    "appointment_daily_append",
    "appointment_merge",
    "dim_patient_history",
    "encounter_dedup",
    "extract_ingest",
    "mart_incremental_refresh",
    "mart_run_history",
    "monthly_snapshot_backfill",
    "profile_incremental_refresh",
    "visit_fact_build",
    "visit_totals_change_log",
    "visit_totals_incremental_refresh",
]
