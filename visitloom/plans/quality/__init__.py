"""Data tests, source audits, and the quality gate that blocks publishing a failing mart."""

from visitloom.plans.quality.audits import (
    age_audit,
    source_load_audit,
    stale_booking_audit,
)
from visitloom.plans.quality.checks import (
    check_accepted_values,
    check_not_null,
    check_unique,
)
from visitloom.plans.quality.gate import model_test_gate
from visitloom.plans.quality.lookups import (
    demographic_source_agreement,
    join_fanout_audit,
    lookup_coverage,
)

__all__ = [
    "age_audit",
    "check_accepted_values",
    "check_not_null",
    "check_unique",
    "demographic_source_agreement",
    "join_fanout_audit",
    "lookup_coverage",
    "model_test_gate",
    "source_load_audit",
    "stale_booking_audit",
]
