"""Tables of one row per patient are joined without passing through the driver. All rows are made up."""

from __future__ import annotations

from carelake import queries as q
from carelake.operators import golden, graph, models
from carelake.session import shared_dir
from tests.conftest import data_root
from tests.test_plans import plan_text


def test_identity_links_are_followed_without_broadcasting_patients(spark):
    shared_dir(spark)
    chain = [(f"P{i:02}", f"key{k}") for i in range(20) for k in (i, i + 1)]
    links = spark.createDataFrame([*chain, ("Q1", None), ("Q2", "own")], "patient_id string, match_key string")
    found = graph.connected_components(links)
    assert "BroadcastHashJoin" not in plan_text(found)
    rows = {r.patient_id: (r.label, r.members) for r in found.collect()}
    assert rows == {f"P{i:02}": ("P00", 20) for i in range(20)} | {"Q1": ("Q1", 1), "Q2": ("Q2", 1)}


def test_merged_roster_does_not_broadcast_persons(spark):
    person = spark.createDataFrame([("P1", "P1"), ("P2", "P1")], "patient_id string, person_id string")
    merged = golden.merged_roster(q.Clean(spark, f"{data_root()}/sf0.001").patients, person)
    text = plan_text(merged)
    assert "SortMergeJoin [patient_id" in text and "Inner, BuildRight" not in text


def test_denial_model_trains_on_stored_claims(spark, monkeypatch):
    given = []

    def model(claims, path):
        given.append(plan_text(claims))
        return claims.select("claim_id")

    monkeypatch.setattr(models, "claim_denial_model", model)
    q.claim_denial_model(spark, f"{data_root()}/sf0.001")
    assert "Join" not in given[0]
