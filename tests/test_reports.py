"""Open sessions, app versions and archive hashes, against the plain Python model."""

import hashlib
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from boxstream.operators.archive_hash import batch_hashes
from boxstream.operators.sessions import peak_sessions
from boxstream.operators.versions import version_periods
from boxstream.plans import archive, devices, topic, usage
from boxstream.session import new_work_dir
from tests import model

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
HOUR = 3_600_000_000


@pytest.fixture(scope="module")
def accepted(spark, folder):
    return [e for e in model.events(topic.messages(spark, folder).collect()) if e["status"] == "ok"]


def micros(moment: datetime) -> int:
    return (moment.astimezone(timezone.utc) - EPOCH) // timedelta(microseconds=1)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def peaks(events: list[tuple[str, int]]) -> list[tuple[int, int, int]]:
    """(hour, opened, peak) from (session, time), counting at every opening and full hour."""
    times = defaultdict(list)
    for session, at in events:
        times[session].append(at)
    spans = [(min(t), max(t)) for t in times.values()]
    rows = []
    for hour in sorted({at - at % HOUR for _, at in events}):
        opened = [a for a, _ in spans if hour <= a < hour + HOUR]
        rows.append((hour, len(opened), max(sum(a <= m <= b for a, b in spans) for m in {hour, *opened})))
    return rows


def session_rows(df):
    return sorted((micros(r.hour), r.opened, r.peak) for r in df.collect())


def test_peak_sessions(spark, folder, accepted):
    want = peaks([(e["fields"]["session"], micros(e["timestamp"])) for e in accepted])
    assert session_rows(usage.peak_sessions(spark, folder)) == want


def test_sessions_that_meet_at_the_hour(spark):
    # Made up for the test: one ends as others begin, one just before the hour, one lasts over a gap.
    events = [("a", 5), ("a", HOUR), ("b", HOUR), ("c", 7), ("c", HOUR - 1), ("d", HOUR), ("d", 4 * HOUR + 1),
              ("e", 4 * HOUR + 2), ("f", 4 * HOUR + 2), ("f", 4 * HOUR + 2), ("g", -1)]
    rows = spark.createDataFrame(events, "session string, at long").select("session", F.timestamp_micros("at").alias("timestamp"))
    found = session_rows(peak_sessions(rows))
    assert found == peaks(events) == [(-HOUR, 1, 1), (0, 2, 2), (HOUR, 2, 3), (4 * HOUR, 2, 2)]
    assert session_rows(peak_sessions(rows.limit(0))) == []


def periods(sightings: dict) -> list[tuple]:
    """Rows of the version history from each device's (version, timestamp) in order."""
    rows = []
    for device, seen in sightings.items():
        starts = [s for i, s in enumerate(seen) if i == 0 or s[0] != seen[i - 1][0]]
        ends = [at for _, at in starts[1:]] + [None]
        rows += [(*device, i + 1, *version, at, end) for i, ((version, at), end) in enumerate(zip(starts, ends))]
    return sorted(rows, key=lambda r: r[:3])


def test_app_version_history(spark, folder, accepted):
    seen = defaultdict(list)
    for r in devices.device_state(spark, folder).collect():
        seen[r.uuid, r.androidId].append(((r.verCode, r.verName), r.timestamp))
    for e in sorted(accepted, key=model.arrival):
        f = e["fields"]
        seen[f["uuid"], f["androidId"]].append(((f["verCode"], f["verName"]), e["timestamp"]))
    found = usage.app_version_history(spark, folder).collect()
    assert sorted((tuple(r) for r in found), key=lambda r: r[:3]) == periods(seen)


def test_versions_that_come_back(spark):
    # Made up for the test: the version changes within an hour, comes back, and stays over several hours.
    codes = [1, 1, 2, 1, 1, 1, 3, 3]
    rows = [("u", "a", c, "v", datetime(2026, 1, 1, i // 2), 0, i, 0) for i, c in enumerate(codes)]
    events = spark.createDataFrame(rows + rows[2:4], "uuid string, androidId string, verCode long, verName string, timestamp timestamp, partition int, offset long, element int")
    known = spark.createDataFrame([("u", "a", 1, "v", datetime(2027, 1, 1))], "uuid string, androidId string, verCode long, verName string, timestamp timestamp")
    found = [(r.period, r.verCode) for r in version_periods(events, known).orderBy("period").collect()]
    assert found == [(1, 1), (2, 2), (3, 1), (4, 3)]


def day_rows(lines) -> list[tuple]:
    batches = defaultdict(list)
    for r in lines:
        batches[r.batch_ms].append(sha(r.value))
    days = defaultdict(list)
    for ms in sorted(batches):
        days[(EPOCH + timedelta(milliseconds=ms)).date()].append((len(batches[ms]), f"{ms}:{sha(''.join(sorted(batches[ms])))}"))
    hashes = {day: sha("".join(text for _, text in days[day])) for day in sorted(days)}
    whole = sha("".join(hashes.values()))
    return [(day, len(days[day]), sum(n for n, _ in days[day]), hashes[day], whole) for day in hashes]


def test_archive_hash(spark, folder):
    sent, log = [], new_work_dir(spark, "report-log")
    want = day_rows(archive.archive_lines(spark, folder).collect())
    assert sorted(tuple(r) for r in archive.archive_hash(spark, folder, log, sent.append).collect()) == want
    assert len(sent) == 1 and want[0][-1] in str(sent[0])


def test_batch_hash_over_many_parts(spark):
    """Batches that begin and end within the parts that a task gets, and one longer than a part."""
    lines = spark.range(3000).select(F.when(F.col("id") < 2000, 5).otherwise(F.col("id") % 7 * 3 - 9).cast("long").alias("batch_ms"), F.col("id").cast("string").alias("value"))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 64)
    try:
        found = {tuple(r) for r in batch_hashes(lines).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    groups = defaultdict(list)
    for r in lines.collect():
        groups[r.batch_ms].append(sha(r.value))
    assert found == {(ms, len(h), sha("".join(sorted(h)))) for ms, h in groups.items()}
