"""Stored consumer positions: the resume filter and the Kafka starting-offsets option."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from boxstream.plans import devices
from boxstream.schema import TOPIC_RECORD_SCHEMA
from boxstream.session import new_work_dir
from boxstream.sources.tables import read_table
from boxstream.sources.topic import after_committed, decode_records, kafka_offsets_option, positions_after, subscribed

POSITIONS = "group_id string, topic string, partition int, committed_offset bigint, committed_at timestamp"


def _positions(spark):
    when = datetime(2026, 3, 1)
    # Made-up positions: a repeated row, a partition with no position, another group.
    rows = [("g", "t", 0, 5, when), ("g", "t", 0, 5, when), ("g", "t", 1, 0, when), ("h", "t", 2, 0, when)]
    return spark.createDataFrame(rows, POSITIONS)


def _records(spark):
    when = datetime(2026, 3, 2)
    rows = [(None, bytearray(b"v%d" % o), "t", p, o, when, 0) for p in (0, 1, 2) for o in range(8)]
    rows.append((bytearray(b"k"), None, "t", 0, 6, when, 0))
    rows.append((None, bytearray(b"x"), "other", 0, 7, when, 0))
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


def test_resume_filter(spark):
    got = after_committed(_records(spark), _positions(spark), "g").collect()
    assert sorted((r.partition, r.offset) for r in got) == sorted(
        [(0, o) for o in range(5, 8)] + [(0, 6)] + [(1, o) for o in range(8)]
    )
    decoded = decode_records(after_committed(_records(spark), _positions(spark), "g"))
    assert {r.key for r in decoded.collect()} == {None, "k"}


def test_positions_move_past_the_records_read(spark):
    after = positions_after(_positions(spark), _records(spark), "g")
    moved = {(r.group_id, r.topic, r.partition): (r.committed_offset, r.records) for r in after.collect()}
    assert moved == {("g", "t", 0): (8, 3), ("g", "t", 1): (8, 8), ("g", "t", 2): (8, 0), ("g", "other", 0): (8, 0), ("h", "t", 2): (0, 0)}
    assert after_committed(_records(spark), after, "g").isEmpty()
    again = positions_after(after, _records(spark).where("offset < 5"), "g").collect()
    assert {(r.group_id, r.topic, r.partition): (r.committed_offset, r.records) for r in again} == {k: (v[0], 0) for k, v in moved.items()}


def test_a_new_partition_is_read_from_the_second_run_on(spark):
    first = positions_after(_positions(spark), _records(spark), "g")
    later = _records(spark).withColumn("offset", F.col("offset") + 5)
    assert {(r.partition, r.offset) for r in after_committed(later, first, "g").where("partition = 2").collect()} == {(2, o) for o in range(8, 13)}


def test_stored_positions_match_python(spark, folder):
    records = {(r.topic, r.partition, r.offset) for r in read_table(spark, folder, "device_messages").collect()}
    old = {(r.group_id, r.topic, r.partition): r for r in read_table(spark, folder, "consumer_offsets").collect()}
    want = {k: (r.committed_offset, 0) for k, r in old.items()}
    for topic, partition in {r[:2] for r in records} | {k[1:] for k in old if k[0] == "device-ingest"}:
        offsets = {o for t, p, o in records if (t, p) == (topic, partition)}
        at = old[key].committed_offset if (key := ("device-ingest", topic, partition)) in old else None
        want[key] = (max([o + 1 for o in offsets] + [at or 0]), sum(o >= at for o in offsets) if at is not None else 0)
    rows = devices.commit_consumer_offsets(spark, folder).collect()
    assert {(r.group_id, r.topic, r.partition): (r.committed_offset, r.records) for r in rows} == want and len(rows) == len(want)
    assert all(r.committed_at == old[(r.group_id, r.topic, r.partition)].committed_at for r in rows if r.group_id != "device-ingest")


def test_a_repeated_run_gives_the_same_table(spark, small):
    """The first run stops before it stores its positions, so the second one reads the same records."""
    state, records = devices.device_state(spark, small), read_table(spark, small, "device_messages")
    positions = read_table(spark, small, "consumer_offsets")
    once, _ = devices.apply_new_records(state, records, positions, "device-ingest", new_work_dir(spark, "run"))
    twice, stored = devices.apply_new_records(once, records, positions, "device-ingest", new_work_dir(spark, "run"))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    assert after_committed(records, stored, "device-ingest").isEmpty()


def test_subscribed_topics(spark):
    assert subscribed(_records(spark), ["t"]).where("topic != 't'").count() == 0


def test_kafka_starting_offsets(spark):
    assert json.loads(kafka_offsets_option(_positions(spark), "g")) == {"t": {"0": 5, "1": 0}}
