"""Tests that each model beats a simple baseline on a holdout period without data leakage."""

import shutil
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    make_scheduled_visit,
    collect_rows,
    fetch_sql_rows,
    visit,
    write_warehouse,
)
from visitloom import Clock
from visitloom.functions.patients import has_status
from visitloom.operators.learning import Features, fit_probability_model
from visitloom.plans import prediction
from visitloom.plans.profile.sql import SPECIALTY_COUNTS
from visitloom.plans.sql import NOW, PATIENT_CTES, TWO_YEARS_AGO, YEAR_AGO
from visitloom.sources import read_table
from visitloom.storage import StoredTable

ACTIVE_A_YEAR_AGO_SQL = f"""
select mrn, max(appt_date) filter (appt_date < {YEAR_AGO}) last_visit,
    count(*) filter (appt_date >= {YEAR_AGO} and appt_date < '2024-02-28 12:00') = 0 lapsed
from appointment where mrn is not null and appt_status = 'Completed'
group by mrn having last_visit >= {TWO_YEARS_AGO}"""

NO_SHOW_CASES_SQL = f"""
select mrn, csn, appt_date, appt_status = 'No Show' no_show,
    avg(no_show::int) filter (appt_date < '2023-09-01')
        over (partition by fin_class_name) payer_rate
from appointment
where mrn is not null and appt_status in ('Completed', 'No Show') and appt_date < {NOW}
qualify appt_date >= '2023-09-01'"""

SPECIALTY_USE_SQL = f"""{PATIENT_CTES}
select distinct mrn, dept_specialty_name, appt_date < {YEAR_AGO} from seen
where mrn is not null and dept_specialty_name is not null and appt_date < {NOW}"""

SPECIALTY_MIX_SQL = f"""{PATIENT_CTES}
select mrn, {SPECIALTY_COUNTS} from seen where mrn is not null group by 1"""

DAILY_VISITS_SQL = f"""{PATIENT_CTES}
select dept_specialty_name, appt_date::date, count(*) from seen
where csn is not null and dept_specialty_name is not null group by 1, 2"""


@pytest.fixture(scope="module")
def largest(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="module")
def flooded(sample, tmp_path_factory):
    """Write the sample appointments, skewed so that most rows are duplicates of one visit."""
    source_dir = tmp_path_factory.mktemp("flooded")
    duplicate = visit(
        "7", 7, "2023-05-05 10:00", dept_specialty_name="PRIMARY CARE", age="70"
    )
    write_warehouse(source_dir, appointment=[duplicate] * 100_000)
    shutil.copy(f"{sample}/appointment.parquet", source_dir / "appointment.parquet")
    return str(source_dir)


def area_under_roc(labels, scores):
    labels = np.array(labels)
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_churn_risk_is_calibrated_and_beats_recency_baseline(spark, largest):
    _, last_visits, lapsed, risks = zip(
        *prediction.churn_risk_model(spark, largest).collect()
    )
    assert abs(np.mean(risks) - np.mean(lapsed)) < 0.03
    assert (
        area_under_roc(lapsed, risks) > 1 - area_under_roc(lapsed, last_visits) + 0.02
    )


@pytest.mark.parametrize("warehouse", ["largest", "flooded"])
def test_no_show_risk_is_calibrated_and_beats_payer_rate_baseline(
    spark, request, warehouse
):
    source = request.getfixturevalue(warehouse)
    *_, no_shows, risks = zip(*prediction.no_show_risk_model(spark, source).collect())
    *_, labels, payer_rates = zip(*fetch_sql_rows(source, NO_SHOW_CASES_SQL))
    payer_rates = [np.mean(labels) if rate is None else rate for rate in payer_rates]
    assert abs(np.mean(risks) - np.mean(no_shows)) < 0.02
    assert area_under_roc(no_shows, risks) > area_under_roc(labels, payer_rates) + 0.02


@pytest.mark.parametrize(
    ("job", "cases"),
    [
        (prediction.churn_risk_model, ACTIVE_A_YEAR_AGO_SQL),
        (
            prediction.no_show_risk_model,
            f"select * exclude (payer_rate) from ({NO_SHOW_CASES_SQL})",
        ),
    ],
    ids=["churn", "no_show"],
)
def test_every_example_gets_valid_probability_on_messy_data(spark, messy, job, cases):
    scored_df = job(spark, messy)
    assert_matches_sql(scored_df.drop("risk"), messy, cases)
    assert all(0 <= row.risk <= 1 for row in scored_df.collect())


@pytest.mark.parametrize(
    ("job", "cutoff", "outcome"),
    [
        (prediction.churn_risk_model, "2023-02-28 12:00", "lapsed"),
        (prediction.next_specialty_prediction, "2023-02-28 12:00", "hit"),
        (prediction.visit_volume_forecast, "2024-01-29 00:00", "actual"),
    ],
    ids=["churn", "next_specialty", "forecast"],
)
def test_rows_after_cutoff_do_not_leak_into_predictions(
    spark, sample, job, cutoff, outcome
):
    appointment_df = read_table(spark, sample, "appointment")
    history_df = appointment_df.where(f"appt_date < timestamp_ntz '{cutoff}'")
    predictions_df = job(spark, {"appointment": history_df}).drop(outcome)
    assert_same_rows(
        collect_rows(predictions_df), collect_rows(job(spark, sample).drop(outcome))
    )


def test_current_churn_risk_matches_backtest_one_year_later(spark, messy):
    as_of_df = prediction.current_churn_risk(
        spark, messy, Clock(at("2023-02-28 12:00"))
    )
    backtest_df = prediction.churn_risk_model(spark, messy).drop("lapsed")
    assert_same_rows(collect_rows(as_of_df), collect_rows(backtest_df))


def test_upcoming_no_show_risk_predicts_actual_outcomes(spark, largest):
    clock = Clock(at("2023-09-01"))
    is_upcoming = (F.col("appt_date") >= clock.now) & has_status("Completed", "No Show")
    as_of_df = read_table(spark, largest, "appointment").withColumn(
        "appt_status", F.when(is_upcoming, "Scheduled").otherwise(F.col("appt_status"))
    )
    scored_df = prediction.upcoming_no_show_risk(
        spark, {"appointment": as_of_df}, clock
    )
    risks = {row[:3]: row.risk for row in scored_df.collect()}
    holdout = fetch_sql_rows(largest, NO_SHOW_CASES_SQL)
    assert (
        area_under_roc([row[3] for row in holdout], [risks[row[:3]] for row in holdout])
        > 0.63
    )


def test_same_day_and_later_outcomes_do_not_leak_into_no_show_risk(spark, sample):
    appointment_df = read_table(spark, sample, "appointment")
    cutoff_filter = "appt_date >= timestamp_ntz '2023-11-07'"
    relabeled_df = appointment_df.where(f"not ({cutoff_filter})").union(
        appointment_df.where(cutoff_filter).replace(
            "Completed", "No Show", "appt_status"
        )
    )

    def collect_risks(df):
        scored_df = prediction.no_show_risk_model(spark, {"appointment": df}).drop(
            "no_show"
        )
        return collect_rows(scored_df.where("appt_date < timestamp_ntz '2023-11-08'"))

    assert_same_rows(collect_risks(relabeled_df), collect_risks(appointment_df))


@pytest.mark.parametrize("warehouse", ["sample", "messy"])
def test_top_three_new_specialties_beat_popularity_baseline(spark, request, warehouse):
    source = request.getfixturevalue(warehouse)
    history = defaultdict(set)
    holdout = defaultdict(set)
    predicted = defaultdict(dict)
    for mrn, specialty, is_history in fetch_sql_rows(source, SPECIALTY_USE_SQL):
        (history if is_history else holdout)[mrn].add(specialty)
    for mrn, rank, specialty, hit in prediction.next_specialty_prediction(
        spark, source
    ).collect():
        assert hit == (specialty in holdout[mrn]) and specialty not in predicted[mrn]
        predicted[mrn][specialty] = rank

    popularity = Counter(
        specialty for visited in history.values() for specialty in visited
    )
    baseline_ranking = sorted(
        popularity, key=lambda specialty: (-popularity[specialty], specialty)
    )
    assert predicted.keys() <= history.keys()
    hits = baseline_hits = 0
    for mrn, visited in history.items():
        candidates = [
            specialty for specialty in baseline_ranking if specialty not in visited
        ]
        assert predicted[mrn].keys() <= set(candidates)
        assert sorted(predicted[mrn].values()) == [1, 2, 3][: len(candidates)]
        hits += not holdout[mrn].isdisjoint(predicted[mrn])
        baseline_hits += not holdout[mrn].isdisjoint(candidates[:3])
    if warehouse == "sample":
        assert hits > 1.5 * baseline_hits


@pytest.mark.parametrize("warehouse", ["sample", "largest", "flooded", "messy"])
def test_forecast_beats_seasonal_naive_baseline(spark, request, warehouse):
    source = request.getfixturevalue(warehouse)
    counts = Counter(
        {row[:2]: row[2] for row in fetch_sql_rows(source, DAILY_VISITS_SQL)}
    )
    start = date(2024, 1, 29)
    rows = collect_rows(prediction.visit_volume_forecast(spark, source))
    specialties = {specialty for specialty, day in counts if day < start}
    days = [start + timedelta(days=n) for n in range(28)]
    assert_same_rows(
        [row[:3] for row in rows],
        [(s, d, counts[s, d]) for s in specialties for d in days],
    )
    assert all(0 <= forecast < np.inf for *_, forecast in rows)

    error = sum(abs(forecast - actual) for *_, actual, forecast in rows)
    baseline = [
        counts[s, start + timedelta(days=day.weekday() - 7)] for s, day, *_ in rows
    ]
    if warehouse != "messy":
        assert error < 0.85 * sum(
            abs(predicted - row[2]) for predicted, row in zip(baseline, rows)
        )


@pytest.mark.parametrize("warehouse", ["sample", "messy"])
def test_segments_converge_with_inertia_at_most_top_specialty_baseline(
    spark, request, tmp_path, warehouse
):
    source = request.getfixturevalue(warehouse)
    counts = {
        mrn: np.array(row)
        for mrn, *row in fetch_sql_rows(source, SPECIALTY_MIX_SQL)
        if any(row)
    }
    rows = prediction.patient_segments(spark, source, target=tmp_path).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (mrn, c.sum()) for mrn, c in counts.items()
    )

    points = np.array([counts[row.mrn] / row.visits for row in rows])
    segments = np.array([row.segment for row in rows])
    assert set(segments) <= set(range(8))

    def compute_squared_distances(labels):
        centroids = {
            label: points[labels == label].mean(axis=0) for label in set(labels)
        }
        assigned_dist = ((points - [centroids[label] for label in labels]) ** 2).sum(
            axis=1
        )
        return assigned_dist, np.min(
            [((points - c) ** 2).sum(axis=1) for c in centroids.values()], axis=0
        )

    assigned_dist, nearest_dist = compute_squared_distances(segments)
    assert [row.squared_distance for row in rows] == pytest.approx(
        assigned_dist, abs=1e-9
    )
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) > 0.99
    top_specialty = points.argmax(axis=1)
    baseline = np.where(
        np.isin(
            top_specialty, np.argsort(-np.bincount(top_specialty), kind="stable")[:7]
        ),
        top_specialty,
        -1,
    )
    assert assigned_dist.sum() <= compute_squared_distances(baseline)[0].sum()

    for segment, size, *shares in (
        StoredTable(spark, tmp_path / "patient_segment").read().collect()
    ):
        assert size == (segments == segment).sum()
        assert shares == pytest.approx(points[segments == segment].mean(axis=0))


def test_booking_with_null_mrn_is_scored_without_history(spark, tmp_path):
    history = [visit(mrn, 1, "2023-01-01") for mrn in "AB"]
    history += [
        visit(mrn, 2, "2023-02-01", appt_status="No Show") for mrn in ("A", None)
    ]
    upcoming = [
        make_scheduled_visit(mrn, 3, "2024-06-03") for mrn in (None, "first time", "A")
    ]
    source = write_warehouse(tmp_path, appointment=history + upcoming)
    risks = {
        row.mrn: row.risk
        for row in prediction.upcoming_no_show_risk(spark, source).collect()
    }
    assert risks[None] == risks["first time"] and len(risks) == 3


def test_model_learns_all_categories_without_downweighting_examples(spark):
    train_df = spark.range(200_000).selectExpr(
        "least(id div 40, 1500) as kind", "id % 10 as lot"
    )
    train_df = train_df.withColumn("outcome", F.expr("lot < if(kind % 2 = 0, 1, 9)"))
    model = fit_probability_model(train_df, "outcome", Features({}, {"kind": "kind"}))
    scored_df = model.score(train_df, "risk")
    assert scored_df.where("(risk > 0.5) != (kind % 2 = 1)").isEmpty()
    assert scored_df.selectExpr("avg(risk - int(outcome))").first()[0] == pytest.approx(
        0, abs=2e-3
    )


def test_forecast_responds_to_sustained_volume_increase(spark, tmp_path):
    mondays = [
        date(2024, 1, 22) - timedelta(weeks=weeks_ago) for weeks_ago in range(100)
    ]
    visits = [
        visit("A", csn, str(day), dept_specialty_name="INFUSION")
        for weeks_ago, day in enumerate(mondays)
        for csn in range(100 if weeks_ago < 6 else 1)
    ]
    source = write_warehouse(tmp_path, appointment=visits)
    forecast_df = prediction.visit_volume_forecast(spark, source)
    assert forecast_df.agg(F.max("forecast")).first()[0] == pytest.approx(50, abs=1)
