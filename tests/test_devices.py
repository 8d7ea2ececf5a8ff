"""The keyed device table: winners, merges, effects and exports against the pure-Python model."""

import pytest
from pyspark.sql import functions as F

from boxstream.operators.cells import encoded_rows, to_cells
from boxstream.operators.devices import merge_device_table
from boxstream.plans import devices, topic
from boxstream.schema import KEY_FIELDS, STORED_FIELDS
from boxstream.session import new_work_dir
from boxstream.sources.tables import read_table
from boxstream.sources.topic import after_committed
from tests import model


@pytest.fixture(scope="module")
def raw(spark, folder):
    return topic.messages(spark, folder).collect()


@pytest.fixture(scope="module")
def accepted(raw):
    return [e for e in model.events(raw) if e["status"] == "ok"]


@pytest.fixture(scope="module")
def state(spark, folder):
    return devices.device_state(spark, folder).collect()


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _expected(table: dict) -> list:
    out = []
    for k, (fields, order) in table.items():
        out += model.field_rows(k, fields, order)
    return sorted(out)


def test_latest_per_device(spark, folder, accepted):
    table = {k: (e["fields"], (e["timestamp"], e["partition"], e["offset"])) for k, e in model.winners(accepted).items()}
    assert _rows(devices.latest_per_device(spark, folder)) == _expected(table)


def test_latest_per_device_by_event_time(spark, folder, accepted):
    best = model.winners(accepted, order=lambda e: (e["fields"]["time"], *model.arrival(e)))
    table = {k: (e["fields"], (e["timestamp"], e["partition"], e["offset"])) for k, e in best.items()}
    assert _rows(devices.latest_per_device_by_event_time(spark, folder)) == _expected(table)


def test_latest_per_device_pair(spark, folder, accepted):
    best = model.winners(accepted, key=lambda e: (e["fields"]["uuid"], e["fields"]["androidId"]))
    want = []
    for (u, a), e in best.items():
        want += [(u, a, *r) for r in model.field_rows(f"{u}_{a}", e["fields"], (e["timestamp"], e["partition"], e["offset"]))]
    assert _rows(devices.latest_per_device_pair(spark, folder)) == sorted(want)


def test_late_winners(spark, folder, accepted):
    best = model.winners(accepted)
    want = []
    for k, w in best.items():
        top = max(e["fields"]["time"] for e in accepted if model.row_key(e["fields"]) == k)
        if w["fields"]["time"] < top:
            want.append((k, w["fields"]["time"], top, w["partition"], w["offset"]))
    assert _rows(devices.late_winner_devices(spark, folder)) == sorted(want)


def test_recent_versions(spark, folder, accepted):
    by_key = {}
    for e in accepted:
        by_key.setdefault(model.row_key(e["fields"]), {})[(e["topic"], *model.arrival(e))] = e
    want = []
    for k, evs in by_key.items():
        for v, e in enumerate(sorted(evs.values(), key=model.arrival, reverse=True)[:3], start=1):
            want.append((k, v, e["partition"], e["offset"], e["element"], e["timestamp"], e["fields"]["time"]))
    assert _rows(devices.recent_versions_per_device(spark, folder)) == sorted(want)


def test_upsert_devices(spark, folder, state, accepted):
    assert _rows(devices.upsert_devices(spark, folder)) == _expected(model.merged_table(state, accepted))


def test_upsert_relaxed(spark, folder, state, raw):
    relaxed = [e for e in model.events(raw, required=KEY_FIELDS) if e["status"] == "ok"]
    assert _rows(devices.upsert_devices_relaxed(spark, folder)) == _expected(model.merged_table(state, relaxed))


def test_upsert_effects(spark, folder, state, accepted):
    have = {r["row_key"] for r in state}
    n = {}
    for e in accepted:
        n[model.row_key(e["fields"])] = n.get(model.row_key(e["fields"]), 0) + 1
    want = [(k, "kept", 0) for k in have - set(n)]
    want += [(k, "replaced" if k in have else "inserted", c) for k, c in n.items()]
    assert _rows(devices.upsert_effects(spark, folder)) == sorted(want)


def test_positions_are_stored_after_the_table(spark, small):
    state, records = devices.device_state(spark, small), topic.messages(spark, small)
    positions = read_table(spark, small, topic.OFFSETS)
    out = new_work_dir(spark, "positions-test")
    table, _ = devices.apply_new_records(state, records, positions, "device-ingest", out)
    stored = spark.read.parquet(f"{out}/positions")
    # With the stored positions nothing is left to read, and the table stays as it is.
    again, _ = devices.apply_new_records(table, records, stored, "device-ingest", f"{out}/again")
    assert again.exceptAll(table).isEmpty() and table.exceptAll(again).isEmpty()
    assert after_committed(records, stored, "device-ingest").isEmpty()


def test_upsert_after_committed_offsets(spark, folder, state, raw):
    offsets = devices.read_table(spark, folder, "consumer_offsets").where("group_id = 'device-ingest'").collect()
    start = {(o.topic, o.partition): o.committed_offset for o in offsets}
    kept = [r for r in raw if (r["topic"], r["partition"]) in start and r["offset"] >= start[(r["topic"], r["partition"])]]
    acc = [e for e in model.events(kept) if e["status"] == "ok"]
    assert _rows(devices.upsert_after_committed_offsets(spark, folder)) == _expected(model.merged_table(state, acc))


def test_upsert_sequence_in_parts(spark):
    # Made-up events in three batches: a late event still wins, colliding keys replace each other.
    schema = "row_key string, uuid string, androidId string, time bigint, timestamp timestamp, partition int, offset bigint, element int"
    ev = [("u1_a", "u1", "a", 100, 1), ("u1_a", "u1", "a", 200, 2), ("u1_b", "u1", "b", 100, 3),
          ("u1_a", "u1", "a", 50, 4), ("a_b_c", "a_b", "c", 100, 5), ("a_b_c", "a", "b_c", 100, 6)]
    rows = [(k, u, a, t, None, 0, s, 0) for k, u, a, t, s in ev]
    df = spark.createDataFrame(rows, schema).withColumn("timestamp", F.timestamp_seconds("offset"))
    fields = ["uuid", "androidId", "time"]
    empty = df.limit(0).select("row_key", *fields, "timestamp", "partition", "offset")
    one_pass = merge_device_table(empty, df, fields=fields)
    t = empty
    for part in ([1, 2, 3], [], [4, 5, 6], [4, 5, 6]):
        t = merge_device_table(t, df.where(F.col("offset").isin(part)), fields=fields)
    got = sorted((r.row_key, r.offset) for r in t.collect())
    assert got == [("a_b_c", 6), ("u1_a", 4), ("u1_b", 3)]
    assert sorted(tuple(r) for r in one_pass.collect()) == sorted(tuple(r) for r in t.collect())


def test_encode_vectors(spark):
    # Made-up rows with the edge values of each encoding.
    rows = [("k0", 0, True, "城市"), ("k1", 256, False, ""), ("k2", -1, None, None),
            ("k3", -9223372036854775808, True, "a"), ("k4", 9223372036854775807, False, "b")]
    df = spark.createDataFrame(rows, "row_key string, cid bigint, isVip boolean, city string")
    enc = encoded_rows(df, ["cid", "isVip", "city"]).select("row_key", "field", F.hex("value").alias("h"))
    got = {(r.row_key, r.field): r.h for r in enc.collect()}
    assert got[("k0", "cid")] == "0000000000000000" and got[("k1", "cid")] == "0000000000000100"
    assert got[("k2", "cid")] == "FFFFFFFFFFFFFFFF" and got[("k3", "cid")] == "8000000000000000"
    assert got[("k4", "cid")] == "7FFFFFFFFFFFFFFF"
    assert got[("k0", "isVip")] == "FF" and got[("k1", "isVip")] == "00" and got[("k2", "isVip")] is None
    assert got[("k0", "city")] == "E59F8EE5B882" and got[("k1", "city")] == "" and got[("k2", "city")] is None
    cells = to_cells(df, ["cid", "isVip", "city"]).collect()
    assert len(cells) == 13 and {c.family for c in cells} == {"f1"}


def test_export_cells_count(spark, folder, state):
    cells = devices.export_device_cells(spark, folder)
    assert cells.count() == 65 * len(state)
    assert cells.select("row_key", "qualifier").distinct().count() == 65 * len(state)


def test_rows_by_uuid_prefix(spark, folder, state):
    u = sorted(r["uuid"] for r in state)[0]
    got = devices.device_rows_by_uuid(spark, folder, u).collect()
    keys = {r["row_key"] for r in state if r["row_key"].startswith(u + "_")}
    assert {r.row_key for r in got} == keys and len(got) == 65 * len(keys)
    assert devices.device_rows_by_uuid(spark, folder, "no such id").count() == 0
    plan = devices.rows_by_uuid(devices.device_state(spark, folder), u)._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith" in plan


def test_latest_plan_trims_before_shuffle(spark, small):
    plan = devices.latest_per_device(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    below_exchange = plan.split("Exchange hashpartitioning", 1)[1]
    assert "WindowGroupLimit" in below_exchange and "Partial" in below_exchange
    assert "Python" not in plan
    merge = merge_device_table(devices.device_state(spark, small), topic.accepted(spark, small))
    merged = merge._jdf.queryExecution().executedPlan().toString()
    assert merged.count("Exchange hashpartitioning") == 1
