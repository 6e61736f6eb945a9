"""Ingest pipe-delimited appointment extracts from satellite offices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitloom.functions.labels import first_match
from visitloom.operators.joins import join_summary
from visitloom.operators.rows import union_by_name
from visitloom.sources import Source, read_table
from visitloom.sources.schemas import ENCOUNTER_SCHEMA
from visitloom.storage import StoredTable, materialize, output_folder

LOADED = "loaded"

_CSN_PATTERN = r"\A[0-9]{1,18}\z"
_LOCAL_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def extract_ingest(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load new extract lines into a typed table, quarantining malformed and duplicate lines.

    Valid rows go to ``extract_appointment`` and rejects to ``extract_appointment_quarantine``.
    Lines already in either table are skipped, so the job is idempotent and safe to restart.
    Returns the validation result of every line, with typed columns for the loaded ones.
    """
    folder = output_folder(spark, target, "extract_appointment")
    loaded = StoredTable(spark, folder)
    quarantine = StoredTable(spark, f"{folder}_quarantine")
    lines = read_table(spark, source, "appointment_extract")
    for table in (loaded, quarantine):
        if table.exists():
            lines = lines.join(table.read(), "line_id", "left_anti")

    validated = materialize(
        validate_lines(lines, loaded.read() if loaded.exists() else None)
    )
    is_loaded = F.col("verdict") == LOADED
    loaded.append(parse_lines(validated.filter(is_loaded)))
    quarantine.append(validated.filter(~is_loaded).drop("line_digest"))

    results = union_by_name(
        [loaded.read().withColumn("verdict", F.lit(LOADED)), quarantine.read()]
    )
    return results.select("line_id", "file_name", "verdict", *ENCOUNTER_SCHEMA)


def validate_lines(
    lines: DataFrame, already_loaded: DataFrame | None = None
) -> DataFrame:
    """Add ``verdict`` and ``line_digest`` columns, accepting only a line's first occurrence."""
    fields = _split_fields(lines)
    csn, appt_date = F.col("csn"), F.col("appt_date")
    is_valid_timestamp = (
        appt_date.rlike(_LOCAL_TIMESTAMP_PATTERN)
        & appt_date.try_cast("timestamp_ntz").isNotNull()
    )
    validation_error = first_match(
        [
            (
                F.expr(f"raw_line is null or size(fields) != {len(ENCOUNTER_SCHEMA)}"),
                "bad_shape",
            ),
            (F.col("mrn") == "mrn", "header"),
            (~csn.rlike(_CSN_PATTERN), "bad_csn"),
            (appt_date.isNotNull() & ~is_valid_timestamp, "bad_date"),
        ]
    )
    digest = F.unhex(F.sha2("raw_line", 256)).alias("line_digest")
    checked = fields.select(*lines.columns, digest, validation_error.alias("defect"))

    occurrences = checked.selectExpr("line_digest", "line_id", "false as is_stored")
    if already_loaded is not None:
        occurrences = union_by_name(
            [occurrences, already_loaded.selectExpr("line_digest", "true as is_stored")]
        )
    duplicates = (
        occurrences.groupBy("line_digest")
        .agg(
            F.expr("count(*) as copies"),
            F.expr("if(bool_or(is_stored), null, min(line_id)) as winner"),
        )
        .filter("copies > 1")
    )
    is_duplicate = F.expr("copies is not null and not line_id <=> winner")
    verdict = F.coalesce("defect", F.when(is_duplicate, "repeat").otherwise(LOADED))
    return join_summary(checked, duplicates, ["line_digest"], "left").select(
        *lines.columns, "line_digest", verdict.alias("verdict")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse lines that passed validation into typed rows, keeping their lineage columns."""
    cast_exprs = (
        f"try_cast({name} as {data_type}) as {name}"
        for name, data_type in ENCOUNTER_SCHEMA.items()
    )
    return _split_fields(lines).selectExpr(
        *cast_exprs, "line_id", "file_name", "line_digest"
    )


def _split_fields(lines: DataFrame) -> DataFrame:
    """Split on every pipe, with no quoting or trimming. Empty and missing fields become null."""
    field_exprs = (
        f"nullif(get(fields, {index}), '') as {name}"
        for index, name in enumerate(ENCOUNTER_SCHEMA)
    )
    return lines.withColumn("fields", F.split("raw_line", r"\|")).selectExpr(
        "*", *field_exprs
    )
