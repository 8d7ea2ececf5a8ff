"""Properties of the merge: batch boundaries and replays never change the device table."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from boxstream.operators.devices import merge_device_table
from boxstream.plans import devices, streams

FIELDS = ["uuid", "androidId", "time"]
SCHEMA = ("row_key string, uuid string, androidId string, time bigint, "
          "timestamp timestamp, partition int, offset bigint, element int")

# Made-up events: few keys (including a colliding pair) and few distinct timestamps, so ties occur.
event = st.tuples(
    st.sampled_from([("u1", "a"), ("u1", "b"), ("a_b", "c"), ("a", "b_c"), ("u2", "a")]),
    st.integers(0, 5), st.integers(0, 2), st.integers(0, 1_000_000),
)


@settings(max_examples=12, deadline=None)
@given(st.lists(event, min_size=1, max_size=25, unique_by=lambda e: (e[2], e[3])), st.data())
def test_any_split_and_replay_gives_one_table(spark, events, data):
    rows = [(f"{u}_{a}", u, a, t * 7, None, p, o, 0) for (u, a), t, p, o in events]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("timestamp", F.timestamp_seconds(F.col("time") % 5))
    empty = df.limit(0).select("row_key", *FIELDS, "timestamp", "partition", "offset")
    once = sorted(tuple(r) for r in merge_device_table(empty, df, fields=FIELDS).collect())
    n = len(rows)
    cuts = sorted(data.draw(st.lists(st.integers(0, n), max_size=3)))
    bounds = [0, *cuts, n]
    ordered = df.orderBy("timestamp", "partition", "offset").collect()
    table = empty
    for lo, hi in zip(bounds, bounds[1:]):
        part = spark.createDataFrame(ordered[lo:hi], df.schema)
        table = merge_device_table(table, part, fields=FIELDS)
        if data.draw(st.booleans()):
            table = merge_device_table(table, part, fields=FIELDS)
    assert sorted(tuple(r) for r in table.collect()) == once


def test_ingest_on_odd_rows_equals_batch_merge(spark):
    from tests.conftest import data
    odd = data("odd")
    assert sorted(tuple(r) for r in streams.ingest_device_events(spark, odd).collect()) == \
        sorted(tuple(r) for r in devices.upsert_devices(spark, odd).collect())
