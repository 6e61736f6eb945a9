"""Structured Streaming jobs that keep stored tables up to date.

No job sets a watermark, because rows can arrive months late and must still be counted. Results are
independent of arrival order and micro-batch boundaries.
"""

from visitloom.streaming.appointments import (
    stream_daily_center_volume,
    stream_latest_visit,
    stream_load_quality,
    stream_visit_totals,
)
from visitloom.streaming.churn import stream_churn_moving_clock
from visitloom.streaming.feeds import stream_dim_patient_upsert, stream_open_bookings
from visitloom.streaming.lapses import stream_lapse_alerts
from visitloom.streaming.rebooking import stream_cancel_rebook

__all__ = [
    "stream_cancel_rebook",
    "stream_churn_moving_clock",
    "stream_daily_center_volume",
    "stream_dim_patient_upsert",
    "stream_lapse_alerts",
    "stream_latest_visit",
    "stream_load_quality",
    "stream_open_bookings",
    "stream_visit_totals",
]
