"""Test duplicate patient detection and record linkage. All patient names here are synthetic."""

import itertools
from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    edit_distance,
    collect_rows,
    fetch_sql_rows,
    write_warehouse,
)
from visitloom import Warehouse
from visitloom.plans import identity

NAME_NORMALIZATION_TABLE = str.maketrans(ascii_lowercase, ascii_uppercase, " ")


def brute_force_similar_pairs(source):
    records_by_zip = defaultdict(set)
    for mrn, name, zip_code in fetch_sql_rows(
        source, "select patient_mrn, patient_name, patient_zip_code from dim_patient"
    ):
        if None not in (mrn, name, zip_code) and name.strip(" "):
            records_by_zip[zip_code].add(
                (mrn, name.translate(NAME_NORMALIZATION_TABLE))
            )
    min_distances = {}
    for records in records_by_zip.values():
        for (a, x), (b, y) in itertools.combinations(sorted(records), 2):
            if a != b and abs(len(x) - len(y)) <= 2:
                min_distances[a, b] = min(
                    edit_distance(x, y), min_distances.get((a, b), 3)
                )
    merged_pairs = {
        frozenset(row)
        for row in fetch_sql_rows(source, "select old_mrn, new_mrn from mrn_merge")
    }
    return [
        (a, b, distance, {a, b} in merged_pairs)
        for (a, b), distance in min_distances.items()
        if distance <= 2
    ]


@pytest.mark.parametrize("warehouse", ["sample", "messy"])
def test_duplicate_candidates_match_brute_force(spark, request, warehouse):
    source = request.getfixturevalue(warehouse)
    expected = brute_force_similar_pairs(source)
    assert len(expected) > 50
    assert_same_rows(
        collect_rows(identity.duplicate_patient_candidates(spark, source)), expected
    )


def test_linkage_recovers_held_out_merges(spark, data_dir):
    tables = Warehouse(spark, data_dir / "sf0.1")
    is_held_out = F.xxhash64(F.least("old_mrn", "new_mrn")) % 4 == 0
    merges_df = tables["mrn_merge"].filter("old_mrn != new_mrn")
    patient_mrns = {
        row.patient_mrn for row in tables["dim_patient"].select("patient_mrn").collect()
    }

    def collect_pairs(df):
        return {frozenset(row) for row in df.select("old_mrn", "new_mrn").collect()}

    held_out_pairs = {
        pair
        for pair in collect_pairs(merges_df.filter(is_held_out))
        if pair <= patient_mrns
    }
    known_merges_df = merges_df.filter(~is_held_out)
    matches_df = identity.patient_record_linkage(
        spark, Warehouse(spark, tables, mrn_merge=known_merges_df)
    )
    match_probabilities = {
        frozenset(row[:2]): row.match_probability for row in matches_df.collect()
    }

    assert len(held_out_pairs & match_probabilities.keys()) > 0.8 * len(held_out_pairs)
    assert len(match_probabilities) < 0.05 * len(patient_mrns)
    assert not collect_pairs(known_merges_df) & match_probabilities.keys()
    assert all(0.5 <= probability <= 1 for probability in match_probabilities.values())


def test_linkage_returns_unique_pairs_on_messy_data(spark, messy):
    matches = identity.patient_record_linkage(spark, messy, min_probability=0).collect()
    assert len({(row.mrn_a, row.mrn_b) for row in matches}) == len(matches) > 0
    assert all(
        row.mrn_a < row.mrn_b and 0 <= row.match_probability <= 1 for row in matches
    )


def test_linkage_scores_all_pairs_with_same_name_and_zip(spark, tmp_path):
    placeholder = {"patient_name": "Doe, Jo", "patient_zip_code": "99999"}
    patients = [placeholder | {"patient_mrn": str(mrn)} for mrn in range(300)]
    source = write_warehouse(tmp_path, dim_patient=patients)
    pairs_df = identity.patient_record_linkage(spark, source, min_probability=0)
    assert pairs_df.count() == 300 * 299 / 2


def test_linkage_scores_all_duplicate_candidates_with_any_shared_address(
    spark, sample, empty
):
    unmerged_tables = Warehouse(spark, sample, mrn_merge=f"{empty}/mrn_merge.parquet")
    scored_df = identity.patient_record_linkage(
        spark, unmerged_tables, min_probability=0
    )
    assert {pair[:2] for pair in brute_force_similar_pairs(sample)} <= {
        row[:2] for row in scored_df.collect()
    }
