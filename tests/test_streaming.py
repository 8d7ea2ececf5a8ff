"""Streaming ingest: batches, empty batches, replays and the checkpoint guard."""

import os
import re

import pytest
from pyspark.sql import functions as F

from boxstream.plans import devices, streams
from boxstream.schema import TOPIC_RECORD_SCHEMA
from boxstream.session import new_work_dir
from boxstream.sources.tables import read_table
from boxstream.streaming import held
from boxstream.streaming import ingest as I


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_equals_batch_merge(spark, small):
    assert _sorted(streams.ingest_device_events(spark, small)) == _sorted(devices.upsert_devices(spark, small))


def test_cells_and_archive(spark, small):
    cells = streams.ingest_device_cells(spark, small)
    per_key = cells.groupBy("row_key").count().select("count").distinct().collect()
    assert [r[0] for r in per_key] == [65]
    arch = streams.archive_raw(spark, small)
    msgs = read_table(spark, small, "device_messages").dropDuplicates(["topic", "partition", "offset"])
    values = [bytes(r.value).decode("utf-8", "replace") for r in msgs.where("value is not null").collect()]
    expected = 0
    for v in values:
        parts = v.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        expected += len(parts) - (1 if v.endswith(("\n", "\r")) else 0)
    assert arch.count() == expected
    assert arch.select("batch_id").distinct().count() == 1


def _stage(spark, small, files):
    stage = new_work_dir(spark, "stage")
    read_table(spark, small, "device_messages").repartitionByRange(files, "timestamp").write.parquet(stage)
    return stage


def _stream(spark, stage):
    return spark.readStream.schema(TOPIC_RECORD_SCHEMA).option("maxFilesPerTrigger", 1).parquet(stage)


def test_many_batches_equal_one(spark, small):
    stage = _stage(spark, small, 3)
    root = new_work_dir(spark, "ingest")
    I.start_ingest(_stream(spark, stage), root, available_now=True).awaitTermination()
    batches = I.logged_batches(spark, I.IngestLayout(root)).collect()
    assert len(batches) == 3 and len({b.batch_ms for b in batches}) <= 3
    state = devices.device_state(spark, small)
    table = I.read_device_table(spark, root, state)
    assert _sorted(devices.table_rows(table)) == _sorted(devices.upsert_devices(spark, small))
    # A compacted snapshot gives the same table, and compaction is repeatable.
    snap = I.compact(spark, root, state)
    assert snap == I.compact(spark, root, state)
    assert _sorted(I.read_device_table(spark, root, state)) == _sorted(table)


def test_empty_batch_writes_nothing(spark, small):
    root = new_work_dir(spark, "ingest")
    layout = I.IngestLayout(root)
    empty = spark.createDataFrame([], TOPIC_RECORD_SCHEMA)
    I.process_batch(I.stamped_records(empty), 0, layout)
    assert not I.path_exists(spark, layout.archive) and not I.path_exists(spark, layout.batches)


def test_replayed_batch_rewrites_in_place(spark, small):
    root = new_work_dir(spark, "ingest")
    layout = I.IngestLayout(root)
    batch = I.stamped_records(read_table(spark, small, "device_messages"))
    I.process_batch(batch, 0, layout)
    first = _sorted(I.read_archive(spark, layout))
    I.process_batch(batch, 0, layout)
    assert _sorted(I.read_archive(spark, layout)) == first
    assert spark.read.parquet(layout.rejects).count() == spark.read.parquet(layout.batch_dir("rejects", 0)).count()


def test_refuses_outputs_without_checkpoint(spark, small):
    root = new_work_dir(spark, "ingest")
    layout = I.IngestLayout(root)
    I.process_batch(I.stamped_records(read_table(spark, small, "device_messages")), 0, layout)
    with pytest.raises(RuntimeError, match="without their checkpoint"):
        I.start_ingest(_stream(spark, _stage(spark, small, 1)), root, available_now=True)


def test_read_topic_and_publish_stream(spark, small):
    topic_rows = streams.read_topic(spark, small)
    assert topic_rows.count() == read_table(spark, small, "device_messages").count()
    from boxstream.plans import logs
    assert sorted(r.value for r in streams.publish_log_files_stream(spark, small).collect()) == \
        sorted(r.value for r in logs.publish_log_files(spark, small).collect())


def test_stamps_and_batch_sql(spark, small):
    stamps = streams.stamp_batch(spark, small).collect()
    assert len(stamps) == 1 and stamps[0].batch_ms > 0
    result = streams.sql_over_batch(spark, small, "SELECT count(*) AS n FROM batch_events WHERE status = 'ok'").collect()
    assert result[0].n == spark.createDataFrame([], "a int").count() + \
        __import__("boxstream.plans.topic", fromlist=["device_count"]).device_count(spark, small).first().events


def test_compaction_between_batches_keeps_the_winner(spark, small):
    """Later records arrive first, so the second batch holds older events of the same devices."""
    messages = I.stamped_records(read_table(spark, small, "device_messages")).cache()
    middle = messages.selectExpr("percentile(unix_micros(timestamp), 0.5) AS m").first()["m"]
    late = F.unix_micros("timestamp") > middle
    state = devices.device_state(spark, small)
    tables = []
    for compacted in (False, True):
        root = new_work_dir(spark, "ingest")
        layout = I.IngestLayout(root)
        I.process_batch(messages.where(late), 0, layout)
        if compacted:
            I.compact(spark, root, state)
        I.process_batch(messages.where(~late), 1, layout)
        tables.append(_sorted(I.read_device_table(spark, root, state)))
    assert tables[0] == tables[1]
    assert tables[0] == _sorted(I.read_device_table(spark, _one_batch(spark, messages), state))


def _one_batch(spark, messages):
    root = new_work_dir(spark, "ingest")
    I.process_batch(messages, 0, I.IngestLayout(root))
    return root


def test_processing_time_batches_are_logged(spark, small):
    log = streams.micro_batches(spark, small, interval="0 seconds").collect()
    records = read_table(spark, small, "device_messages").where("value IS NOT NULL").select("topic", "partition", "offset").distinct().count()
    assert [r.batch_id for r in log] == [0] and log[0].records == records and log[0].batch_ms > 0


def test_a_batch_is_parsed_once(spark, small, monkeypatch):
    """Events are held for the reject and change tables, so no plan of either holds a parser above the held rows."""
    plans = []
    for name in ("write_rejects", "write_changes"):
        original = getattr(I, name)
        monkeypatch.setattr(I, name, lambda events, *a, f=original: (plans.append(events._jdf.queryExecution().withCachedData().toString()), f(events, *a)))
    I.process_batch(I.stamped_records(read_table(spark, small, "device_messages")), 0, I.IngestLayout(new_work_dir(spark, "ingest")))
    assert len(plans) == 2 and all(p.startswith("InMemoryRelation") for p in plans)


def test_copies_in_a_batch_are_looked_for_once(spark, monkeypatch):
    """Positions are counted before the batch is read for its records, whose plan counts none; odd rows stay as they are."""
    plans = []
    original = held.distinct_records
    monkeypatch.setattr(held, "distinct_records", lambda *a: (found := original(*a), plans.append(found._jdf.queryExecution().withCachedData().toString()))[0])
    # Made up for the test: copies, a position held by two texts, positions with nulls and empty texts.
    rows = [("t", 0, n, "text") for n in range(50)] + [("t", 0, 1, "text")] * 2 + [("t", 0, 2, "other"), ("t", 0, 3, None), ("t", 0, 3, None)]
    rows += [(None, 0, 1, "text"), (None, 0, 1, "text"), ("t", None, None, ""), ("t", None, None, "")]
    batch = spark.createDataFrame(rows, "record_topic string, partition int, offset bigint, value string")
    with held.held_records(batch) as records:
        assert records.count() == len(set(rows)) and {tuple(r) for r in records.collect()} == set(rows)
    assert len(plans) == 1 and not re.search(r"\bAggregate \[", plans[0])
    with held.held_records(batch.limit(0)) as records:
        assert records is None


def test_a_snapshot_is_merged_only_with_later_batches(spark, small):
    """Right after a compaction the table is the snapshot, read without a shuffle; one more batch is merged with it."""
    messages = I.stamped_records(read_table(spark, small, "device_messages")).cache()
    state = devices.device_state(spark, small)
    root = new_work_dir(spark, "ingest")
    layout = I.IngestLayout(root)
    I.process_batch(messages.where("offset % 2 = 0"), 0, layout)
    merged = _sorted(I.read_device_table(spark, root, state))
    I.compact(spark, root, state)
    table = I.read_device_table(spark, root, state)
    assert "Window" not in table._jdf.queryExecution().optimizedPlan().toString()
    assert _sorted(table) == merged
    # A batch that stopped before its log entry does not count; a logged one does.
    I.process_batch(messages.where("offset % 2 = 1"), 1, layout, steps=("archive", "rejects", "changes"))
    assert _sorted(I.read_device_table(spark, root, state)) == merged
    I.process_batch(messages.where("offset % 2 = 1"), 1, layout)
    assert _sorted(I.read_device_table(spark, root, state)) == _sorted(I.read_device_table(spark, _one_batch(spark, messages), state))
