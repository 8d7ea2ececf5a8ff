"""Topic events: statuses, parsing, projections and counts against the pure-Python model."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from boxstream.operators.events import STATUSES, classify_events, distinct_records, split_payloads, topic_records
from boxstream.plans import topic
from boxstream.schema import EVENT_FIELDS, EVENT_FIELD_NAMES, KEY_FIELDS, STORED_FIELDS
from tests import model


@pytest.fixture(scope="module")
def raw(spark, folder):
    return topic.messages(spark, folder).collect()


def _pos(e):
    return (e["partition"], e["offset"], e["element"])


def test_validate_events_matches_model(spark, folder, raw):
    got = {(r.partition, r.offset, r.element): r.status for r in topic.validate_events(spark, folder).collect()}
    want = {_pos(e): e["status"] for e in model.events(raw)}
    assert got == want


def test_validate_relaxed_matches_model(spark, folder, raw):
    got = {(r.partition, r.offset, r.element): r.status for r in topic.validate_events_relaxed(spark, folder).collect()}
    want = {_pos(e): e["status"] for e in model.events(raw, required=KEY_FIELDS)}
    assert got == want
    assert "missing_field" not in set(got.values())


def test_validation_summary_has_all_statuses(spark, folder, raw):
    got = {r.status: r.events for r in topic.validation_summary(spark, folder).collect()}
    want = model.counts_by_status(model.events(raw))
    assert set(got) == set(STATUSES)
    assert got == {s: want.get(s, 0) for s in STATUSES}


def test_parse_events_values(spark, folder, raw):
    rows = topic.parse_events(spark, folder).collect()
    got = {(r.partition, r.offset, r.element, r.field): (r.parse_error, r.value) for r in rows}
    want = {}
    for e in model.events(raw):
        if e["status"] == "blank":
            continue
        err = e["status"] in ("malformed", "type_mismatch")
        for n in EVENT_FIELD_NAMES:
            want[(*_pos(e), n)] = (err, model.as_text(n, e["fields"].get(n)))
    assert got == want


def test_project_events(spark, folder, raw):
    got = Counter((r.partition, r.offset, r.element, r.field, r.value) for r in topic.project_events(spark, folder).collect())
    want = Counter()
    for e in model.events(raw):
        if e["status"] == "ok":
            for n in STORED_FIELDS:
                want[(*_pos(e), n, model.as_text(n, e["fields"][n]))] += 1
    assert got == want


def test_reject_lines(spark, folder, raw):
    rows = topic.reject_lines(spark, folder).collect()
    got = {(r.partition, r.offset, r.element): (r.reason, r.value) for r in rows}
    evs = [e for e in model.events(raw) if e["status"] not in ("ok", "blank")]
    assert set(got) == {_pos(e) for e in evs}
    for e in evs:
        reason, value = got[_pos(e)]
        assert reason == e["status"]
        if e["element"] == 0 and value == e["event"]:
            continue
        assert json.loads(value) == json.loads(e["event"])


def test_device_key_rows(spark, folder, raw):
    rows = topic.device_key_rows(spark, folder).collect()
    got = {(r.partition, r.offset, r.element): (r.uuid, r.androidId, r.row_key) for r in rows}
    want = {}
    for e in model.events(raw):
        if e["status"] in ("ok", "missing_key", "missing_field", "type_mismatch"):
            f = e["fields"]
            want[_pos(e)] = (f.get("uuid"), f.get("androidId"), model.row_key(f))
    assert got == want


def test_counts_and_collisions(spark, folder, raw):
    ok = [e for e in model.events(raw) if e["status"] == "ok"]
    keys = {model.row_key(e["fields"]) for e in ok}
    dc = topic.device_count(spark, folder).first()
    assert (dc.devices, dc.events) == (len(keys), len(ok))
    est = topic.approx_devices_seen(spark, folder).first().devices_estimate
    assert abs(est - len(keys)) <= 0.05 * len(keys)
    pairs = {}
    for e in ok:
        pairs.setdefault(model.row_key(e["fields"]), set()).add((e["fields"]["uuid"], e["fields"]["androidId"]))
    want = {k: len(v) for k, v in pairs.items() if len(v) > 1}
    got = {r.row_key: r.pairs for r in topic.key_collisions(spark, folder).collect()}
    assert got == want


def test_message_values_and_split(spark, folder, raw):
    recs = model.records(raw)
    got = {(r.partition, r.offset): r.value for r in topic.message_values(spark, folder).collect()}
    assert got == {(r["partition"], r["offset"]): r["value"] for r in recs}
    split = topic.split_array_payloads(spark, folder).collect()
    want = set()
    for r in recs:
        for element, _, text in model.split(r["value"]):
            want.add((r["partition"], r["offset"], element))
    assert {(r.partition, r.offset, r.element) for r in split} == want


def test_duplicate_payloads(spark, folder, raw):
    groups = {}
    for r in model.records(raw):
        if r["value"].strip() == "":
            continue
        groups.setdefault(r["value"], []).append(r["timestamp"])
    want = {v: (len(ts), min(ts)) for v, ts in groups.items() if len(ts) >= 2}
    got = {r.value: (r.records, r.first_timestamp) for r in topic.duplicate_payloads(spark, folder).collect()}
    assert got == want


def test_parse_runs_once_and_stays_in_jvm(spark, small):
    plan = topic.accepted(spark, small)._jdf.queryExecution().executedPlan().toString()
    # One parse splits arrays, one parses the event, and two settle repeated names
    # in events with a wrong type: none is copied into a filter.
    assert plan.count("from_json(") == 4
    assert plan.count("Generate ") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_statuses_of_made_up_events(spark):
    # Made-up payloads covering each status and the JSON corner cases.
    full = {n: ("x" if t == "string" else 1 if t == "bigint" else True) for n, t in
            [(n, __import__("boxstream.schema", fromlist=["FIELD_TYPES"]).FIELD_TYPES[n]) for n in EVENT_FIELD_NAMES]}
    ok = json.dumps(full)
    no_city = json.dumps({k: v for k, v in full.items() if k != "city"})
    bad_cid = json.dumps({**full, "cid": "n/a"})
    big_cid = ok.replace('"cid": 1', '"cid": 9223372036854775808')
    no_uuid = json.dumps({**full, "uuid": None})
    upper = json.dumps({("UUID" if k == "uuid" else k): v for k, v in full.items()})
    twice = ok[:-1] + ', "time": null}'
    arr = "[" + ok + ", 42]"
    rows = [(i, t) for i, t in enumerate([ok, "", "   ", ok[:40], no_city, bad_cid, big_cid, no_uuid, upper, twice, arr,
                                          "null", "[1, 2", "  " + ok + "\n"])]
    df = spark.createDataFrame(rows, "offset bigint, value string")
    got = {(r.offset, r.element): r.status for r in classify_events(df).collect()}
    assert got == {
        (0, 0): "ok", (1, 0): "blank", (2, 0): "blank", (3, 0): "malformed", (4, 0): "missing_field",
        (5, 0): "type_mismatch", (6, 0): "type_mismatch", (7, 0): "missing_key", (8, 0): "missing_key",
        (9, 0): "missing_field", (10, 0): "ok", (10, 1): "malformed", (11, 0): "malformed", (12, 0): "malformed",
        (13, 0): "ok",
    }


def test_strict_json_of_made_up_events(spark):
    # Made-up payloads that a lax parser would accept, or read differently.
    full = {n: {"string": "x", "bigint": 1, "boolean": True}[t] for n, t in EVENT_FIELDS}
    ok = json.dumps(full)
    cases = {
        ok + " xyz": ["malformed"],
        ok + ok: ["malformed"],
        ok + "," + ok: ["malformed"],
        f"[{ok}] xyz": ["malformed"],
        "{'uuid':'a'}": ["malformed"],
        ok.replace('"city": "x"', '"city": NaN'): ["malformed"],
        ok.replace('"city": "x"', '"city": "a\tb"'): ["malformed"],
        "\u3000\u00a0 ": ["blank"],
        ok[:-1] + ', "cid": "n/a", "cid": 5}': ["ok"],
        ok[:-1] + ', "cid": "n/a"}': ["type_mismatch"],
        json.dumps([ok, None, full, "", 7]): ["malformed", "malformed", "ok", "malformed", "malformed"],
        "[]": [],
    }
    df = spark.createDataFrame(list(enumerate(cases)), "offset bigint, value string")
    rows = sorted(classify_events(df).collect(), key=lambda r: (r.offset, r.element))
    got = {text: [r.status for r in rows if r.offset == i] for i, text in enumerate(cases)}
    assert got == cases
    cids = {r.offset: r.cid for r in rows}
    assert (cids[8], cids[9]) == (5, None)
    split = {r.element: r.value for r in split_payloads(df.where("offset = 10")).collect()}
    assert [json.loads(split[i]) for i in range(5)] == [ok, None, full, "", 7]


def test_copies_are_found_without_shuffling_payloads(spark, small):
    records = topic_records(topic.messages(spark, small))
    plan = distinct_records(records)._jdf.queryExecution().optimizedPlan().toString()
    # Only the rows that may be copies are grouped with their payload.
    assert len([line for line in plan.splitlines() if "Aggregate [" in line and "value#" in line]) == 1
    assert plan.count("Join LeftAnti") == plan.count("Join LeftSemi") == 1


def test_copies_of_made_up_records(spark):
    # Made-up records: a copy, and equal payloads at other positions.
    rows = [("t", 0, 1, "a"), ("t", 0, 1, "a"), ("t", 0, 2, "a"), ("u", 0, 1, "a")]
    records = spark.createDataFrame(rows, "record_topic string, partition int, offset long, value string")
    assert sorted(map(tuple, distinct_records(records).collect())) == sorted(set(rows))
