"""Approximate metrics. Results are exact where that adds no extra cost."""

from visitloom.plans.estimates.distinct_patients import approx_distinct_patients
from visitloom.plans.estimates.frequencies import (
    approx_heavy_record_numbers,
    approx_visit_gap_quantiles,
)
from visitloom.plans.estimates.sampling import chart_audit_sample

__all__ = [
    "approx_distinct_patients",
    "approx_heavy_record_numbers",
    "approx_visit_gap_quantiles",
    "chart_audit_sample",
]
