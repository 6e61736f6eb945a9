"""Source schemas. Columns are nullable, keys may be duplicated, and column order breaks ties."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Source system encounter columns; also the field layout of an extract line.
ENCOUNTER_SCHEMA = {
    "mrn": "string",
    "csn": "bigint",
    "fin_class_name": "string",
    "appt_group": "string",
    "appt_status": "string",
    "appt_date": "timestamp_ntz",
    "age": "string",
    "department_name": "string",
    "dept_specialty_name": "string",
    "center_name": "string",
    "visit_prov_id": "string",
    "visit_provider_name": "string",
    "visit_provider_type": "string",
}

APPOINTMENT_SCHEMA = {**ENCOUNTER_SCHEMA, "loaded_at": "timestamp_ntz"}

DIM_PATIENT_SCHEMA = {
    "patient_mrn": "string",
    "pat_id": "string",
    "patient_name": "string",
    "patient_sex": "string",
    "ethnic_group": "string",
    "race": "string",
    "language": "string",
    "patient_zip_code": "string",
    "patient_city": "string",
    "patient_state": "string",
}

# CDC metadata columns that precede the row data in a change feed.
CHANGE_METADATA_SCHEMA = {
    "change_id": "bigint",
    "change_kind": "string",
    "changed_at": "timestamp_ntz",
}

SCHEMAS = {
    "appointment": APPOINTMENT_SCHEMA,
    "patient": {
        "mrn": "string",
        "sex_name": "string",
        "race_1": "string",
        "race_2": "string",
    },
    "patient_language": {"pat_mrn_id": "string", "pt_language": "string"},
    "dim_patient": DIM_PATIENT_SCHEMA,
    "population_zipcode_irs": {
        "zip": "string",
        "county": "string",
        "latitude": "double",
        "longitude": "double",
        "irs_estimated_population": "bigint",
    },
    "provider_panel": {"visit_prov_id": "string", "visit_provider_name": "string"},
    "appointment_change": {**CHANGE_METADATA_SCHEMA, **APPOINTMENT_SCHEMA},
    "dim_patient_change": {**CHANGE_METADATA_SCHEMA, **DIM_PATIENT_SCHEMA},
    "appointment_extract": {
        "line_id": "bigint",
        "file_name": "string",
        "raw_line": "string",
    },
    "mrn_merge": {
        "merge_id": "bigint",
        "old_mrn": "string",
        "new_mrn": "string",
        "merged_at": "timestamp_ntz",
    },
}

# MRN column of each patient lookup table.
PATIENT_KEYS = {
    "patient": "mrn",
    "patient_language": "pat_mrn_id",
    "dim_patient": "patient_mrn",
}

# Intended primary key of each source table used by the profile.
INTENDED_KEYS = {"appointment": "csn", **PATIENT_KEYS, "population_zipcode_irs": "zip"}

# Source types that cast losslessly to each declared type. Numeric types are rejected for string
# columns other than age, since MRNs and ZIP codes would have lost their leading zeros.
_NARROW_INTEGERS = {"tinyint", "smallint", "int"}
_COMPATIBLE_TYPES = {
    "bigint": _NARROW_INTEGERS,
    "double": _NARROW_INTEGERS | {"float", "decimal"},
    "timestamp_ntz": {"date", "timestamp"},
    "string": {"char", "varchar"},
}
_NUMERIC_TYPES = _COMPATIBLE_TYPES["double"] | {"bigint", "double"}

# Tie-breaker columns for a patient's appointments with the same status, time and encounter number.
TIE_BREAKERS = [
    c for c in ENCOUNTER_SCHEMA if c not in ("mrn", "appt_status", "appt_date", "csn")
]


class SchemaError(ValueError):
    """A source or one of its declared columns is missing, or a column has the wrong type."""


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Cast columns to the table's schema, matching names case-insensitively and dropping extras.

    Raises:
        SchemaError: If columns are missing or mistyped. Lists the table and each invalid column.
    """
    expected_types = SCHEMAS[table]
    if df.dtypes == list(expected_types.items()):
        return df
    actual_types = {name.lower(): dtype for name, dtype in df.dtypes}
    errors = []
    for column, dtype in expected_types.items():
        if column not in actual_types:
            errors.append(f"{table}.{column} is missing")
        elif not _is_compatible_type(column, actual_types[column], dtype):
            errors.append(
                f"{table}.{column} is {actual_types[column]}, expected {dtype}"
            )
    if errors:
        raise SchemaError("; ".join(errors))
    return df.selectExpr(
        *(
            f"cast({name} as {dtype}) as {name}"
            for name, dtype in expected_types.items()
        )
    )


def _is_compatible_type(column: str, actual_type: str, expected_type: str) -> bool:
    base_type = actual_type.partition("(")[0]
    if (
        base_type in (expected_type, "void")
        or base_type in _COMPATIBLE_TYPES[expected_type]
    ):
        return True
    return column == "age" and base_type in _NUMERIC_TYPES
