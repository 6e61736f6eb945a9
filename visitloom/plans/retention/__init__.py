"""Patient retention, churn and outreach reports."""

from visitloom.plans.retention.churn import (
    care_cohort_summary,
    churn_by_payer_and_age,
    provider_churn_scorecard,
    recency_distribution,
)
from visitloom.plans.retention.cohorts import (
    active_base_monthly,
    cohort_retention,
    new_patient_conversion,
    return_time_survival,
)
from visitloom.plans.retention.outreach import (
    churn_due_soon,
    churn_outreach_list,
    next_upcoming_appointment,
)

__all__ = [
    "active_base_monthly",
    "care_cohort_summary",
    "churn_by_payer_and_age",
    "churn_due_soon",
    "churn_outreach_list",
    "cohort_retention",
    "new_patient_conversion",
    "next_upcoming_appointment",
    "provider_churn_scorecard",
    "recency_distribution",
    "return_time_survival",
]
