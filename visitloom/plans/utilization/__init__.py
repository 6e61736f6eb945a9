"""Utilization analytics: visit volumes, attendance, care pathways and patient-level metrics."""

from visitloom.plans.utilization.attendance import (
    missed_appointment_rates,
    missed_visit_recovery,
)
from visitloom.plans.utilization.pathways import (
    care_episodes,
    payer_spells,
    specialty_overlap,
    specialty_transitions,
)
from visitloom.plans.utilization.patients import (
    continuity_of_care,
    high_utilizers,
    primary_care_attribution,
)
from visitloom.plans.utilization.volumes import (
    payer_mix_monthly,
    specialty_monthly_trend,
    trainee_visit_share,
    visit_volume_rollup,
)

__all__ = [
    "care_episodes",
    "continuity_of_care",
    "high_utilizers",
    "missed_appointment_rates",
    "missed_visit_recovery",
    "payer_mix_monthly",
    "payer_spells",
    "primary_care_attribution",
    "specialty_monthly_trend",
    "specialty_overlap",
    "specialty_transitions",
    "trainee_visit_share",
    "visit_volume_rollup",
]
