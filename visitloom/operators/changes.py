"""Operators for applying change data capture (CDC) feeds.

A feed row contains ``change_id``, ``change_kind`` and ``changed_at``, followed by the full row
after the change. Rows may be late or duplicated; precedence depends only on timestamp and id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitloom.functions.dates import hours_since_epoch
from visitloom.operators.joins import anti_join
from visitloom.operators.rows import (
    ascending,
    first_per_key,
    union_by_name,
    filter_not_null,
)
from visitloom.operators.sequences import SkewAwareWindow, per_sequence


def is_upsert() -> Column:
    """Return a predicate that matches any change other than a delete."""
    return F.col("change_kind") != "delete"


def get_latest_changes(feed: DataFrame, key: str) -> DataFrame:
    """Return the latest change for each non-null key, breaking ties by highest ``change_id``."""
    return first_per_key(
        filter_not_null(feed, key), [key], [F.desc("changed_at"), F.desc("change_id")]
    )


def apply_changes(table: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Apply each key's latest change as an upsert or delete that supersedes all of its rows.

    Rows whose key is not in the feed are unchanged, including duplicates and null keys.
    """
    upserts = get_latest_changes(feed, key).filter(is_upsert())
    return anti_join(table, feed, key).unionByName(upserts.select(*table.columns))


def build_version_history(table: DataFrame, feed: DataFrame, key: str) -> DataFrame:
    """Build an SCD Type 2 history: every version of each non-null key and its validity interval.

    The initial version is the key's row in the table (the first in sort order, if there are
    several) and has a null ``valid_from``. No-op changes create no version, and a delete only
    closes one. Adds ``version_no``, ``valid_from``, ``valid_to`` and ``is_current`` to the table's
    columns.
    """
    value_cols = [column for column in table.columns if column != key]
    order_by = ["changed_at"]

    def build_versions(events: DataFrame, window: SkewAwareWindow) -> DataFrame:
        # Base table rows have a null changed_at, so they are deduplicated together and sort first.
        states = first_per_key(
            events, [key, *order_by], [F.desc("change_id"), *ascending(value_cols)]
        )
        state = F.when(F.isnull("change_kind") | is_upsert(), F.struct(*value_cols))
        states = states.select(key, *order_by, state.alias("state"))
        states = window.previous(states, order_by, F.struct("state"), "before")
        states = states.filter("not state <=> before.state").drop("before")
        states = window.running_total(
            states, order_by, F.expr("nvl2(state, 1, 0)"), "number"
        )
        states = window.following(states, order_by, F.col("changed_at"), "valid_to")
        return filter_not_null(states, "state").selectExpr(
            *(
                column if column == key else f"state.{column}"
                for column in table.columns
            ),
            "int(number) as version_no",
            "changed_at as valid_from",
            "valid_to",
            "valid_to is null as is_current",
        )

    events = filter_not_null(union_by_name([feed, table]), key)
    return per_sequence(
        events, [key], [hours_since_epoch("changed_at")], build_versions
    )
