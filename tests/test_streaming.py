"""Tests that streaming results match batch results regardless of order, batching or restarts."""

import pytest

from tests.messy import generate_messy_tables
from tests.support import (
    assert_matches_sql,
    at,
    make_scheduled_visit,
    change,
    append_source_file,
    collect_rows,
    get_reference_sql,
    stopping_at_commit,
    visit,
    write_warehouse,
)
from visitloom import FEED_END, streaming
from visitloom.storage import KeyedTable, SettingsChanged, StoredTable
from visitloom.streaming.runner import StreamOptions

ONE_FILE_PER_BATCH = StreamOptions(files_per_batch=1)

# Maps each job to its streaming source and the commit at which its second batch is partly written.
STREAMS = {
    "stream_visit_totals": ("appointment", 2),
    "stream_latest_visit": ("appointment", 2),
    "stream_daily_center_volume": ("appointment", 3),
    "stream_load_quality": ("appointment", 2),
    "stream_lapse_alerts": ("appointment", 3),
    "stream_cancel_rebook": ("appointment_change", 3),
    "stream_open_bookings": ("appointment_change", 10),
    "stream_churn_moving_clock": ("appointment_change", 10),
    "stream_dim_patient_upsert": ("dim_patient_change", 4),
}


@pytest.mark.parametrize("name", streaming.__all__)
def test_stream_recovers_from_mid_batch_failure(spark, tmp_path, name):
    job, (source_table, stop_commit) = getattr(streaming, name), STREAMS[name]
    tables = generate_messy_tables(seed=3)
    rows = tables[source_table]
    source = write_warehouse(tmp_path / "in", **tables | {source_table: rows[0::3]})
    append_source_file(source, source_table, rows[1::3])
    with stopping_at_commit(stop_commit, after=True):
        job(spark, source, target=tmp_path, pace=ONE_FILE_PER_BATCH)
    append_source_file(source, source_table, rows[2::3])
    resumed_df = job(spark, source, target=tmp_path, pace=ONE_FILE_PER_BATCH)
    assert_matches_sql(resumed_df, source, get_reference_sql(job))


def test_lapse_alert_is_raised_closed_and_retracted(spark, tmp_path):
    source = write_warehouse(
        tmp_path / "in", appointment=[visit("A", 1, "2022-01-10 09:00")]
    )
    alert = ("A", at("2022-01-10 09:00"), at("2023-01-10 09:00"))

    def collect_alerts():
        return collect_rows(
            streaming.stream_lapse_alerts(spark, source, target=tmp_path)
        )

    assert collect_alerts() == [(*alert, None)]
    append_source_file(source, "appointment", [visit("A", 2, "2023-06-01")])
    assert collect_alerts() == [(*alert, at("2023-06-01"))]
    append_source_file(source, "appointment", [visit("A", 3, "2023-01-10 09:00")])
    assert collect_alerts() == []


def test_late_arriving_booking_updates_stored_cancellation(spark, tmp_path):
    def make_event(change_id, operation, timestamp, csn, status):
        row = make_scheduled_visit(
            "A", csn, "2024-06-01", appt_status=status, dept_specialty_name="ALLERGY"
        )
        return change(change_id, operation, timestamp, row)

    def collect_rebookings():
        rebookings_df = streaming.stream_cancel_rebook(spark, source, target=tmp_path)
        return collect_rows(rebookings_df.select("change_id", "rebooked_csn"))

    initial_events = [
        make_event(1, "update", "2024-03-28", 10, "Canceled"),
        make_event(2, "insert", "2024-03-28", 10, "Scheduled"),
        make_event(3, "insert", "2024-04-04 00:00:01", 11, "Scheduled"),
    ]
    source = write_warehouse(tmp_path / "in", appointment_change=initial_events)
    assert collect_rebookings() == [(1, None)]
    append_source_file(
        source,
        "appointment_change",
        [make_event(4, "insert", "2024-04-04", 12, "Scheduled")],
    )
    assert collect_rebookings() == [(1, 12)]


def test_null_key_changes_are_quarantined_without_duplicates(spark, messy, tmp_path):
    streaming.stream_dim_patient_upsert(spark, messy, target=tmp_path)
    quarantine_df = KeyedTable(
        spark, tmp_path / "live_dim_patient_quarantine", ["change_id"]
    ).read()
    expected_sql = "select distinct * from dim_patient_change where patient_mrn is null"
    assert_matches_sql(quarantine_df, messy, expected_sql)


def test_stream_rejects_restart_with_different_clock(spark, messy, tmp_path):
    streaming.stream_visit_totals(spark, messy, target=tmp_path)
    with pytest.raises(SettingsChanged, match="2024-02-29"):
        streaming.stream_visit_totals(spark, messy, FEED_END, target=tmp_path)


@pytest.mark.parametrize(
    "job", [streaming.stream_visit_totals, streaming.stream_lapse_alerts]
)
def test_empty_source_directory_produces_empty_table(spark, empty, tmp_path, job):
    assert_matches_sql(
        job(spark, {"appointment": tmp_path}), empty, get_reference_sql(job)
    )


@pytest.mark.parametrize(
    ("job", "streamed", "row"),
    [
        (streaming.stream_lapse_alerts, "appointment", visit("7", 7, "2023-01-01")),
        (
            streaming.stream_daily_center_volume,
            "appointment",
            visit("7", 7, "2022-01-01"),
        ),
        (
            streaming.stream_open_bookings,
            "appointment_change",
            change(1, "delete", "2024-03-02", {"csn": 7}),
        ),
    ],
    ids=["lapses", "volume", "bookings"],
)
def test_single_row_batch_reads_one_bucket(
    spark, tmp_path, monkeypatch, job, streamed, row
):
    rows = [visit(str(n), 100 + n, f"2022-01-{1 + n % 28:02}") for n in range(60)]
    rows += [make_scheduled_visit(str(n), n, "2024-06-01") for n in range(60)]
    source = write_warehouse(tmp_path / "in", appointment=rows)
    job(spark, source, target=tmp_path)
    original_read, buckets_read = StoredTable.read, []

    def read_and_record_buckets(table, version=None):
        folders = (version or table.version()).folders
        buckets_read.append(
            {name.split("/")[0] for name in folders if name.startswith("bucket=")}
        )
        return original_read(table, version)

    monkeypatch.setattr(StoredTable, "read", read_and_record_buckets)
    append_source_file(source, streamed, [row])
    assert_matches_sql(
        job(spark, source, target=tmp_path), source, get_reference_sql(job)
    )
    assert max(map(len, buckets_read)) == 1
