"""References resolve without copying the records to every machine."""

from stockflow.operators.matching import resolve_refs
from stockflow.operators.postings import append_notes

from tests.builders import build


def test_records_are_shuffled_not_broadcast(spark, capsys):
    t = build(spark, trade_orders=[{"code": f"SO-{i}"} for i in range(1, 13)])
    refs = spark.createDataFrame([("so-2",), ("SO-1",), ("o-1",), ("5",), ("SO-99",), ("",)], "value string")
    found = resolve_refs(t, refs, "order")
    got = {r.value: (r.status, r.matched_id, r.candidates) for r in found.collect()}
    assert got == {"so-2": ("matched", 2, []), "SO-1": ("matched", 1, []), "o-1": ("ambiguous", None, [1, 10, 11, 12]), "5": ("matched", 5, []),
                   "SO-99": ("no_match", None, []), "": ("no_match", None, [])}
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_notes_are_attached_without_broadcasts(spark, capsys):
    t = build(spark, trade_orders=[{"code": "SO-1"}], production_orders=[{"code": "MO-1", "item_id": 1, "planned_qty": 1}])
    requests = spark.createDataFrame([("so-1", "seen"), ("mo-1", "seen"), ("x", "seen")], "ref string, note string")
    found = append_notes(t, requests).outcomes
    assert {r.ref: (r.record, r.outcome) for r in found.collect()} == {
        "so-1": ("SO-1", "appended"), "mo-1": ("MO-1", "appended"), "x": (None, "refused:no_match")}
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_outcomes_notes_and_history_share_one_resolution(spark, capsys):
    t = build(spark, trade_orders=[{"code": "SO-1"}, {"code": "X-7"}], production_orders=[{"code": "MO-1", "item_id": 1, "planned_qty": 1}, {"code": "X-7", "item_id": 1, "planned_qty": 1}])
    requests = spark.createDataFrame([("x-7", "seen"), ("x-7", "again"), ("mo-1", " "), ("O-1", None), ("", "seen"), (None, "seen")], "ref string, note string")
    done = append_notes(t, requests)
    assert sorted((r.ref, r.record, r.outcome) for r in done.outcomes.collect() if r.record) == [("x-7", "X-7", "appended")] * 2
    assert sorted((r.ref, r.outcome) for r in done.outcomes.collect() if not r.record) == [
        ("", "refused:no_match"), ("O-1", "refused:blank_note"), ("mo-1", "refused:blank_note")]
    assert sorted(r.note for r in done.appended["activity"].collect()) == ["again", "seen"]
    for rows in (done.outcomes, done.appended["activity"], done.appended["audit"]):
        rows.explain()
    assert "Join" not in capsys.readouterr().out
