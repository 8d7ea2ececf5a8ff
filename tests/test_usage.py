"""Change feed, usage reports and the archive by day, against the plain Python model."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from boxstream.plans import archive, devices, topic, usage
from boxstream.schema import EVENT_FIELD_NAMES, STORED_FIELDS
from boxstream.session import new_work_dir
from boxstream.sinks.archive import compact_by_day
from tests import model


@pytest.fixture(scope="module")
def accepted(spark, folder):
    return [e for e in model.events(topic.messages(spark, folder).collect()) if e["status"] == "ok"]


@pytest.fixture(scope="module")
def state(spark, folder):
    return {r["row_key"]: model.state_fields(r) for r in devices.device_state(spark, folder).collect()}


@pytest.fixture
def far_time_zone(spark):
    """Dates must not follow the session's time zone."""
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def by_event(accepted):
    """Events equal in all fields, together."""
    groups = defaultdict(list)
    for e in accepted:
        groups[tuple(repr(e["fields"].get(f)) for f in EVENT_FIELD_NAMES)].append(e)
    return list(groups.values())


def test_device_change_feed(spark, folder, accepted, state):
    want = set()
    for key, event in model.winners(accepted).items():
        for field in STORED_FIELDS:
            new = model.as_text(field, event["fields"][field])
            old = model.as_text(field, state[key][field]) if key in state else None
            if key not in state or old != new:
                want.add((key, field, "updated" if key in state else "inserted", old, new))
    rows = devices.device_change_feed(spark, folder).collect()
    assert {tuple(r) for r in rows} == want and len(rows) == len(want)


def test_daily_usage(spark, folder, accepted, state, far_time_zone):
    days = defaultdict(lambda: [0, set(), 0])
    for copies in by_event(accepted):
        # Python's timestamps are in the machine's time zone, which the epoch seconds undo.
        day = datetime.fromtimestamp(min(e["timestamp"] for e in copies).timestamp(), timezone.utc).date()
        fields = copies[0]["fields"]
        days[day][0] += 1
        days[day][1].add(model.row_key(fields))
        days[day][2] += fields["duration"] if fields["eventType"] == "play" else 0
    seen, want = set(state), []
    for day in sorted(days):
        events, keys, play_ms = days[day]
        want.append((day, events, len(keys), len(keys - seen), play_ms))
        seen |= keys
    assert sorted(tuple(r) for r in usage.daily_usage(spark, folder).collect()) == want


def test_title_viewing(spark, folder, accepted):
    titles = defaultdict(lambda: [0, set(), 0, None])
    for copies in by_event([e for e in accepted if e["fields"]["eventType"] == "play"]):
        fields = copies[0]["fields"]
        title = titles[fields["cid"]]
        title[0] += 1
        title[1].add(model.row_key(fields))
        title[2] += fields["duration"]
        title[3] = max([(model.arrival(e), fields["name"]) for e in copies] + [title[3]] * (title[3] is not None))
    want = sorted((cid, last[1], plays, len(keys), play_ms) for cid, (plays, keys, play_ms, last) in titles.items())
    assert sorted(tuple(r) for r in usage.title_viewing(spark, folder).collect()) == want


def test_compact_archive(spark, folder, far_time_zone):
    lines = archive.archive_lines(spark, folder).collect()
    want = Counter((datetime.fromtimestamp(r.batch_ms / 1000, timezone.utc).date(), r.batch_ms, r.value) for r in lines)
    assert Counter(tuple(r) for r in archive.compact_archive(spark, folder).collect()) == want


def test_compacted_archive_has_one_folder_per_day(spark):
    day = 86_400_000
    lines = spark.range(40).select((F.col("id") % 4 * (day // 2) + 3 * day - 1).alias("batch_ms"), F.lit(" x").alias("value"))
    out = new_work_dir(spark, "days")
    rows = compact_by_day(lines, out)
    assert {r[0] for r in rows.select("archive_date").distinct().collect()} == {date(1970, 1, 3), date(1970, 1, 4), date(1970, 1, 5)}
    again = compact_by_day(rows.select("batch_ms", "value"), new_work_dir(spark, "days"))
    assert again.exceptAll(rows).isEmpty() and rows.exceptAll(again).isEmpty()
    with pytest.raises(Exception, match="already exists|cannot move"):
        compact_by_day(lines, out)


def test_an_incomplete_archive_does_not_count(spark, monkeypatch):
    from boxstream.sinks import archive as module

    # Made up for the test: lines that come and go with each read stand for lost ones.
    there = F.udf(lambda _: random.random() < 0.5, "boolean").asNondeterministic()
    lines = spark.range(1000).select(F.lit(5).cast("long").alias("batch_ms"), F.lit("x").alias("value")).where(there("id"))
    moved = []
    monkeypatch.setattr(module, "rename_folder", lambda *a: moved.append(a))
    with pytest.raises(RuntimeError, match="incomplete: batch 5"):
        compact_by_day(lines, new_work_dir(spark, "days"))
    assert not moved
