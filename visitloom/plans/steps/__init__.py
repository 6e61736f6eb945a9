"""Intermediate profile steps as standalone queries, for tracing how a metric is derived."""

from visitloom.plans.steps.appointments import (
    appointments_against_clock,
    appointments_in_lookback,
    appointments_preventing_churn,
    bookings_earliest_first,
    completed_or_scheduled,
    encounter_columns,
    identified_appointments,
    latest_visit_rows,
    primary_care_visits,
    trainee_visits,
    visit_ages,
    visit_months,
    visits_newest_first,
    visits_of_counted_patients,
)
from visitloom.plans.steps.columns import (
    gender_resolution,
    language_resolution,
    latest_age_band_positions,
    latest_age_bands,
    latest_payer_groups,
    latest_trainee_flags,
    new_patient_flags,
    one_year_churn,
    primary_care_cohort,
    provider_panel_cohort,
    race_resolution,
    source_races,
    specialty_visit_counts,
    two_year_churn,
)
from visitloom.plans.steps.lookups import (
    latest_visit_with_language,
    latest_visit_with_patient,
    source_languages,
    totals_with_demographics,
    totals_with_geography,
    totals_with_identity,
    totals_with_next_booking,
    totals_with_specialty_counts,
    unbooked_flags,
)
from visitloom.plans.steps.outputs import (
    provider_visit_shares,
    source_inventory,
    visit_totals_table,
    visit_totals_view,
)
from visitloom.plans.steps.summaries import (
    booked_flags,
    churn_dates,
    counted_visits,
    earliest_visits,
    engagement_stages,
    first_bookings,
    months_since_last_visit,
    patients_with_counted_visits,
    primary_care_providers,
    provider_specialty_counts,
    visit_kind_counts,
    visits_by_provider,
)

__all__ = [
    "appointments_against_clock",
    "appointments_in_lookback",
    "appointments_preventing_churn",
    "booked_flags",
    "bookings_earliest_first",
    "churn_dates",
    "completed_or_scheduled",
    "counted_visits",
    "earliest_visits",
    "encounter_columns",
    "engagement_stages",
    "first_bookings",
    "gender_resolution",
    "identified_appointments",
    "language_resolution",
    "latest_age_band_positions",
    "latest_age_bands",
    "latest_payer_groups",
    "latest_trainee_flags",
    "latest_visit_rows",
    "latest_visit_with_language",
    "latest_visit_with_patient",
    "months_since_last_visit",
    "new_patient_flags",
    "one_year_churn",
    "patients_with_counted_visits",
    "primary_care_cohort",
    "primary_care_providers",
    "primary_care_visits",
    "provider_panel_cohort",
    "provider_specialty_counts",
    "provider_visit_shares",
    "race_resolution",
    "source_inventory",
    "source_languages",
    "source_races",
    "specialty_visit_counts",
    "totals_with_demographics",
    "totals_with_geography",
    "totals_with_identity",
    "totals_with_next_booking",
    "totals_with_specialty_counts",
    "trainee_visits",
    "two_year_churn",
    "unbooked_flags",
    "visit_ages",
    "visit_kind_counts",
    "visit_months",
    "visit_totals_table",
    "visit_totals_view",
    "visits_by_provider",
    "visits_newest_first",
    "visits_of_counted_patients",
]
