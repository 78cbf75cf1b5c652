from datetime import date
from decimal import Decimal

import pytest

from tests.support import raw, rows, updates
from wardhouse.plans.merges import PatientTotals, VisitLedger, VisitStore
from wardhouse.schema import ENCOUNTERS, PATIENTS
from wardhouse.sources.versions import Versions


def make_visit(visit_id, patient, year, cost):
    start = f"{year}-06-01"
    return {
        "id": visit_id,
        "patient": patient,
        "start_time": start,
        "total_claim_cost": cost,
    }


def delivered(update_id, day, record):
    return {"update_id": update_id, "extract_date": date(2024, 12, day)} | record


@pytest.fixture
def visits(request, spark, tmp_path):
    store = getattr(request, "param", VisitStore)(spark, str(tmp_path))
    history = [make_visit("e1", "p1", 2019, "10"), make_visit("e2", "p2", 2020, "5")]
    store.load(raw(spark, ENCOUNTERS, *history, make_visit("e2", "p2", 2021, "7")))
    return store


@pytest.fixture
def correction(spark):
    """Return an update that replaces both e2 rows with one for a different patient and year."""
    return updates(
        spark, ENCOUNTERS, delivered(1, 30, make_visit("e2", "p1", 2022, "-1"))
    )


def test_merge_rewrites_only_changed_year_partitions(visits, correction):
    before = visits.table.year_folders(visits.table.versions.current())
    assert visits.merge(correction) == [2020, 2021, 2022]
    after = visits.table.year_folders(visits.table.versions.current())
    assert after.keys() == {2019, 2022}
    assert after[2019] == before[2019]
    assert visits.merge(correction) == []


def test_interrupted_merge_loses_no_rows(visits, correction, monkeypatch):
    def interrupt(*_):
        raise KeyboardInterrupt

    before = rows(visits.read())
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Versions, "commit", interrupt)
        visits.merge(correction)
    assert rows(visits.read()) == before
    visits.merge(correction)
    assert rows(visits.read().select("encounter_id", "update_id")) == [
        ("e1", None),
        ("e2", 1),
    ]


@pytest.mark.parametrize("visits", [VisitStore, VisitLedger], indirect=True)
def test_totals_apply_changes_exactly_once_without_rereading_history(
    spark, visits, correction, tmp_path, monkeypatch
):
    totals = PatientTotals(spark, str(tmp_path), visits)
    totals.catch_up()
    assert rows(totals.read()) == [("p1", 1, Decimal(10)), ("p2", 2, Decimal(12))]

    stale = make_visit("e2", "p2", 2020, "99")
    new = make_visit("e3", "p3", 2024, None)
    late_batch = updates(
        spark, ENCOUNTERS, delivered(2, 29, stale), delivered(3, 29, new)
    )
    for batch in (correction, late_batch, correction):
        visits.merge(batch)
    original_read = visits.table.read
    monkeypatch.setattr(
        visits.table, "read", lambda among, version: original_read(among, version)
    )
    for _ in range(2):
        totals.catch_up()
        assert rows(totals.read()) == [("p1", 2, Decimal(9)), ("p3", 1, Decimal(0))]


@pytest.mark.parametrize("visits", [VisitLedger], indirect=True)
def test_ledger_writes_only_updated_visits(spark, visits, correction):
    original_base_dir = visits.table.versions.current().folders["0"]
    for _ in range(2):
        visits.merge(correction)
    base_dir, delta_dir = visits.table.versions.current().folders.values()
    assert base_dir == original_base_dir
    assert spark.read.parquet(visits.table.versions.path(delta_dir)).count() == 1


@pytest.mark.parametrize("visits", [VisitStore, VisitLedger], indirect=True)
def test_totals_are_recomputed_after_full_load(spark, visits, tmp_path):
    totals = PatientTotals(spark, str(tmp_path), visits)
    totals.catch_up()
    visits.load(raw(spark, ENCOUNTERS, make_visit(None, "p9", 2024, "3")))
    totals.catch_up()
    assert rows(totals.read()) == [("p9", 0, Decimal(3))]
