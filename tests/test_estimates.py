"""Test approximate distinct counts and stratified sampling against exact counts."""

from collections import defaultdict
from statistics import median

import pytest

from tests.support import collect_rows, fetch_sql_rows
from visitloom.plans import estimates
from visitloom.plans.sql import PATIENT_CTES
from visitloom.sources import read_table

EXACT_CUBE_SQL = f"""{PATIENT_CTES}
select center_name, dept_specialty_name, year(appt_date), count(csn), count(distinct mrn) from seen
where mrn is not null and center_name is not null and dept_specialty_name is not null
group by cube (1, 2, 3)"""

STRATA_SQL = f"""{PATIENT_CTES}
select center_name, dept_specialty_name, list(distinct csn) from seen where csn is not null
group by 1, 2"""


@pytest.fixture(params=["largest", "messy"])
def source(request, data_dir, messy):
    return messy if request.param == "messy" else str(data_dir / "sf0.1")


def test_approx_distinct_patients_is_within_tolerance_for_every_group(spark, source):
    exact_counts = {row[:3]: row[3:] for row in fetch_sql_rows(source, EXACT_CUBE_SQL)}
    rows = collect_rows(estimates.approx_distinct_patients(spark, source))
    assert len(rows) == len(exact_counts)
    for *group_key, visits, approx_patients in rows:
        exact_visits, exact_patients = exact_counts[tuple(group_key)]
        assert visits == exact_visits
        assert abs(approx_patients - exact_patients) <= max(0.03 * exact_patients, 1)


def test_audit_sample_has_up_to_twenty_rows_per_stratum_with_correct_weights(
    spark, source
):
    strata = {row[:2]: row[2] for row in fetch_sql_rows(source, STRATA_SQL)}
    sampled_csns = defaultdict(list)
    for *stratum, csn, size, weight in collect_rows(
        estimates.chart_audit_sample(spark, source)
    ):
        sampled_csns[tuple(stratum)].append(csn)
        assert (size, weight) == (len(strata[tuple(stratum)]), size / min(size, 20))
    for stratum, encounters in strata.items():
        assert len(set(sampled_csns[stratum]) & set(encounters)) == len(
            sampled_csns[stratum]
        )
        assert len(sampled_csns[stratum]) == min(len(encounters), 20)


def test_audit_sample_is_unbiased_and_depends_only_on_encounters_and_seed(
    spark, data_dir
):
    source = str(data_dir / "sf0.1")
    sample = set(collect_rows(estimates.chart_audit_sample(spark, source)))
    medians = {
        row[:2]: median(row[2])
        for row in fetch_sql_rows(source, STRATA_SQL)
        if len(row[2]) > 100
    }
    in_lower_half = [row[2] <= medians[row[:2]] for row in sample if row[:2] in medians]
    assert 0.47 < sum(in_lower_half) / len(in_lower_half) < 0.53

    appointment_df = read_table(spark, source, "appointment")
    repartitioned_df = appointment_df.union(
        appointment_df.filter("appt_group = 'New'")
    ).repartition(5)
    assert (
        set(
            collect_rows(
                estimates.chart_audit_sample(spark, {"appointment": repartitioned_df})
            )
        )
        == sample
    )
    assert (
        set(collect_rows(estimates.chart_audit_sample(spark, source, seed=1))) != sample
    )
