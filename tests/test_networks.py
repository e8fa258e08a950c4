"""Tests for connected components and hospital transfer networks."""

from __future__ import annotations

from random import Random

from claimloom.operators.networks import (
    connected_components,
    extract_hospital_moves,
    build_transfer_edges,
)
from claimloom.plans.care import hospital_transfer_networks
from claimloom.sources.frames import create_constant_table
from tests.builders import claim, write_folder
from tests.compare import rows


def test_connected_components_with_long_chain_star_and_self_loop(spark):
    chain = Random(2).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *[(199, n) for n in range(100, 199)],
        (300, 300),
        (100, 199),
    ]
    components_df = connected_components(
        create_constant_table(spark, edges, "u long, v long")
    )
    assert dict(rows(components_df)) == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        range(101, 200), 100
    )


def test_skewed_patient_id_links_every_discharge_to_every_next_day_admission(
    spark, tmp_path
):
    discharges = [claim("all", -9, end=0, prvdr_num=f"L{n:03}") for n in range(150)]
    admissions = [claim("all", 1, end=None, prvdr_num=f"E{n:03}") for n in range(70)]
    non_transfers = [
        claim("all", 2, end=9, prvdr_num="late"),
        claim(None, 0, prvdr_num="nobody"),
    ]
    data_dir = write_folder(
        tmp_path, inpatient_claims=discharges + admissions + non_transfers
    )
    assert rows(hospital_transfer_networks(spark, data_dir)) == [
        *[(f"E{n:03}", 150, "E000", 220) for n in range(70)],
        *[(f"L{n:03}", 70, "E000", 220) for n in range(150)],
        ("late", 0, "late", 1),
        ("nobody", 0, "nobody", 1),
    ]


def test_edge_count_is_linear_in_claims_for_skewed_patient_id(spark):
    claims_df = spark.range(2000).selectExpr(
        "'all' as bene_id",
        "id as node",
        "date'2009-01-01' as from_dt",
        "from_dt as thru_dt",
    )
    assert build_transfer_edges(extract_hospital_moves(claims_df)).count() == 2000
