"""Patient profiles, retention reports and data-quality jobs for outpatient data, on Spark."""

from visitloom.clock import FEED_END, SNAPSHOT, Clock, LiveClock
from visitloom.rules import STANDARD_RULES, Rules
from visitloom.sources import SchemaError, Source, Warehouse

__all__ = [
    "FEED_END",
    "SNAPSHOT",
    "STANDARD_RULES",
    "Clock",
    "LiveClock",
    "Rules",
    "SchemaError",
    "Source",
    "Warehouse",
]
