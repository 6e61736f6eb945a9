"""Test the command-line interface."""

import json
from datetime import datetime, timedelta

import pytest

from tests.support import collect_rows, visit, write_warehouse
from visitloom.cli import build_parser, main
from visitloom.jobs import JOBS

pytestmark = pytest.mark.usefixtures("shared_session")


@pytest.fixture
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("visitloom.cli.create_session", lambda name: spark)


def test_every_job_is_listed_in_help_and_has_a_docstring():
    help_text = build_parser().format_help()
    assert all(name in help_text and job.__doc__ for name, job in JOBS.items())


def test_as_of_defaults_to_now_and_can_be_overridden(spark, tmp_path):
    visits = [
        visit("recent", 1, datetime.now() - timedelta(days=2)),
        visit("old", 2, "2019-01-01"),
    ]
    source = write_warehouse(tmp_path / "in", appointment=visits)
    main(f"first_visit --source {source} --output {tmp_path}/now".split())
    main(
        f"first_visit --source {source} --output {tmp_path}/then --as-of 2020-01-01".split()
    )
    assert spark.read.parquet(f"{tmp_path}/now").count() == 1
    assert spark.read.parquet(f"{tmp_path}/then").count() == 2


def test_passes_rules_table_paths_and_options_to_job(spark, tmp_path):
    visit_fields = {
        "dept_specialty_name": "GERIATRICS",
        "visit_prov_id": "p",
        "appt_status": "COMPLETED",
    }
    visits = [
        visit("A", 1, "2024-01-01", **visit_fields),
        visit("A", 2, "2023-01-01", **visit_fields),
    ]
    source = write_warehouse(tmp_path / "in", appointment=visits)
    (tmp_path / "rules.json").write_text(json.dumps({"primary_care": ["GERIATRICS"]}))
    main(f"""primary_care_attribution --as-of 2024-02-29 --months 6 --any-case
        --rules {tmp_path}/rules.json --output {tmp_path}/out --format json
        --table appointment={source}/appointment.parquet
        --table provider_panel={source}/provider_panel.parquet""".split())
    output_df = spark.read.json(f"{tmp_path}/out")
    assert collect_rows(output_df.select("mrn", "provider_visits")) == [("A", 1)]


def test_source_schema_mismatch_exits_with_clear_error(messy):
    with pytest.raises(SystemExit, match="appointment.csn is missing"):
        main(["visit_totals", "--table", f"appointment={messy}/patient.parquet"])


def test_fail_on_exits_only_when_rows_match(messy, empty):
    main(["check_not_null", "--source", empty, "--fail-on", "true"])
    with pytest.raises(SystemExit, match="check_not_null has rows"):
        main(["check_not_null", "--source", messy, "--fail-on", "column_name = 'mrn'"])
