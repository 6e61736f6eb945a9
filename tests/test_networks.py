"""Tests for provider PageRank and care team detection."""

import random
from collections import Counter

import pytest

from tests.support import solve_page_rank, fetch_sql_rows, visit, write_warehouse
from visitloom.plans import networks
from visitloom.plans.sql import PATIENT_CTES

TRANSITIONS_SQL = f"""{PATIENT_CTES}
select visit_prov_id, lead(visit_prov_id) over (partition by mrn order by appt_date, visit_prov_id)
from seen where mrn is not null and visit_prov_id is not null"""


@pytest.mark.parametrize("warehouse", ["sample", "messy"])
def test_flow_rank_matches_linear_system_solution(spark, request, warehouse):
    source = request.getfixturevalue(warehouse)
    transitions = fetch_sql_rows(source, TRANSITIONS_SQL)
    edge_weights = Counter(
        (src, dst) for src, dst in transitions if dst not in (None, src)
    )
    out_weights = Counter(src for src, _ in edge_weights.elements())
    in_weights = Counter(dst for _, dst in edge_weights.elements())

    rows = networks.provider_flow_rank(spark, source).collect()
    expected = solve_page_rank({src for src, _ in transitions}, edge_weights)
    assert {row.visit_prov_id: row.score for row in rows} == pytest.approx(
        expected, rel=1e-3
    )
    assert all(row[1:3] == (in_weights[row[0]], out_weights[row[0]]) for row in rows)


def test_detects_care_teams_despite_mrn_shared_by_all_teams(spark, tmp_path):
    rng = random.Random(0)
    teams = [[f"{team}{member}" for member in range(8)] for team in "abcde"]
    providers = [provider for team in teams for provider in team]
    encounters = [
        (f"p{n}", provider)
        for n in range(400)
        for provider in rng.sample(teams[n % 5], 3)
    ]
    encounters += [(f"p{n}", rng.choice(providers)) for n in range(60)]
    encounters += [("walk-in", rng.choice(providers)) for _ in range(3000)] + [
        ("loner", "z0")
    ]
    visits = [
        visit(
            mrn,
            csn,
            f"2023-01-01 00:00:00.{rng.randrange(10**6):06}",
            visit_prov_id=provider,
        )
        for csn, (mrn, provider) in enumerate(encounters)
    ]
    source = write_warehouse(tmp_path, appointment=visits)
    rows = networks.provider_care_teams(spark, source).collect()
    expected = {provider: (team[0], 8) for team in teams for provider in team} | {
        "z0": ("z0", 1)
    }
    assert {row.visit_prov_id: (row.team_id, row.team_size) for row in rows} == expected
    assert all(row.in_team_share > 0.7 for row in rows if row.team_size > 1)


def test_each_provider_belongs_to_exactly_one_team_on_messy_data(spark, messy):
    rows = networks.provider_care_teams(spark, messy).collect()
    providers = {provider for provider, _ in fetch_sql_rows(messy, TRANSITIONS_SQL)}
    assert sorted(row.visit_prov_id for row in rows) == sorted(providers)
    team_sizes = Counter(row.team_id for row in rows)
    assert all(row.team_size == team_sizes[row.team_id] for row in rows)


def test_providers_sharing_patients_form_team_regardless_of_visit_order(
    spark, tmp_path
):
    # Interleave each patient's in-team visits with visits to providers who have no other patients.
    visits = [
        visit(
            f"{team}{n}",
            1,
            f"2023-01-{2 * step + offset + 1:02}",
            visit_prov_id=provider,
        )
        for team in "ab"
        for n in range(3)
        for step in range(3)
        for offset, provider in enumerate([f"{team}{step}", f"x{team}{n}{step}"])
    ]
    teams_df = networks.provider_care_teams(
        spark, write_warehouse(tmp_path, appointment=visits)
    )
    teams = {row.visit_prov_id: row.team_id for row in teams_df.collect()}
    assert [teams[f"{team}{step}"] for team in "ab" for step in range(3)] == [
        "a0"
    ] * 3 + ["b0"] * 3
