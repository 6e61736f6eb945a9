"""Validation that an incrementally built table uses the same settings on every run."""

from __future__ import annotations

import json
from dataclasses import asdict, is_dataclass

from pyspark.sql import SparkSession

from visitloom.storage.files import SharedPath


class SettingsChanged(ValueError):
    """A job's settings differ from those its target table was created with."""


def pin_settings(spark: SparkSession, table_dir: str, **settings: object) -> None:
    """Save the settings in the table directory on the first run and validate them on later runs.

    Rows from earlier runs are not recomputed, so changed settings would make the table
    inconsistent.
    """
    serialized = json.dumps(
        settings, default=lambda v: asdict(v) if is_dataclass(v) else str(v)
    )
    settings_file = SharedPath(spark, f"{table_dir}/_settings.json")
    if not settings_file.is_file():
        settings_file.create_text(serialized)
        return
    pinned = json.loads(settings_file.read_text())
    for name, value in json.loads(serialized).items():
        if pinned.get(name) != value:
            raise SettingsChanged(
                f"{table_dir} was started with {name} = {pinned.get(name)}, not {value};"
                " use the same again, or a new target"
            )
