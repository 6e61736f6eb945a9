"""Label normalization on read, emulating a case-insensitive warehouse collation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitloom.functions.labels import normalize_label, normalize_term_case
from visitloom.rules import (
    CANCELED,
    COMPLETED,
    FOLLOW_UP,
    NEW,
    NO_SHOW,
    SCHEDULED,
    STANDARD_RULES,
    Rules,
)
from visitloom.sources.warehouse import Warehouse


def with_normalized_labels(
    warehouse: Warehouse, rules: Rules = STANDARD_RULES
) -> Warehouse:
    """Return a warehouse that normalizes known labels, ignoring ASCII case and trailing spaces.

    Labels are normalized on read, so every job sees the canonical spelling. Keys are unchanged.
    The trade-off is that status filters are no longer pushed down to Parquet, only date filters.
    """

    def normalize_appointments(df: DataFrame) -> DataFrame:
        provider_type = normalize_term_case(
            F.col("visit_provider_type"), rules.trainee_terms
        )
        return _normalize_label_columns(
            df.withColumn("visit_provider_type", provider_type),
            appt_status=[COMPLETED, SCHEDULED, CANCELED, NO_SHOW],
            appt_group=[FOLLOW_UP, NEW],
            fin_class_name=rules.payer_classes,
            dept_specialty_name=sorted(
                {*rules.specialties.values(), *rules.primary_care}
            ),
        )

    def normalize_patients(df: DataFrame) -> DataFrame:
        return _normalize_label_columns(
            df,
            patient_sex=list(rules.sex_placeholders),
            ethnic_group=list(rules.hispanic_groups),
            race=list(rules.race_placeholders),
            language=list(rules.language_placeholders),
        )

    return warehouse.adjusted(
        appointment=normalize_appointments,
        appointment_change=normalize_appointments,
        dim_patient=normalize_patients,
        dim_patient_change=normalize_patients,
    )


def _normalize_label_columns(df: DataFrame, **labels_by_column: list[str]) -> DataFrame:
    return df.withColumns(
        {
            name: normalize_label(F.col(name), labels)
            for name, labels in labels_by_column.items()
        }
    )
