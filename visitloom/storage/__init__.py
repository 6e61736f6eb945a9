"""Output storage: views, Parquet tables with atomic commits, and shared scratch space."""

from visitloom.storage.keyed import KeyedTable
from visitloom.storage.settings import SettingsChanged, pin_settings
from visitloom.storage.tables import StoredTable
from visitloom.storage.views import publish_view
from visitloom.storage.workspace import (
    Keep,
    cached,
    materialize,
    output_folder,
    scratch_tables,
)

__all__ = [
    "Keep",
    "KeyedTable",
    "SettingsChanged",
    "StoredTable",
    "cached",
    "materialize",
    "output_folder",
    "pin_settings",
    "publish_view",
    "scratch_tables",
]
