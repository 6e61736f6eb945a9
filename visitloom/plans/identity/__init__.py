"""Patient identity resolution across medical record numbers (MRNs)."""

from visitloom.plans.identity.duplicates import duplicate_patient_candidates
from visitloom.plans.identity.linkage import patient_record_linkage
from visitloom.plans.identity.masking import profile_masked_extract
from visitloom.plans.identity.master import (
    patient_master_record,
    patient_profile_deduplicated,
)
from visitloom.plans.identity.merges import mrn_merge_survivors, person_level_totals

__all__ = [
    "duplicate_patient_candidates",
    "mrn_merge_survivors",
    "patient_master_record",
    "patient_profile_deduplicated",
    "patient_record_linkage",
    "person_level_totals",
    "profile_masked_extract",
]
