"""Queries with a DuckDB statement of their result, compared row for row."""

from datetime import timezone

import duckdb

from boxstream.plans import topic


def _duck(folder, sql, tables):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(v.astimezone(timezone.utc).replace(tzinfo=None) if hasattr(v, "tzinfo") and v.tzinfo else v for v in r))
    return sorted(out, key=repr)


def test_message_values(spark, folder):
    want = _duck(folder, topic.MESSAGE_VALUES_SQL, ["device_messages"])
    assert _norm(topic.message_values(spark, folder).collect()) == _norm(want)


def test_duplicate_payloads(spark, folder):
    want = _duck(folder, topic.DUPLICATE_PAYLOADS_SQL, ["device_messages"])
    assert _norm(topic.duplicate_payloads(spark, folder).collect()) == _norm(want)


def test_resume_from_committed_offsets(spark, folder):
    want = _duck(folder, topic.RESUME_FROM_COMMITTED_OFFSETS_SQL, ["device_messages", "consumer_offsets"])
    assert _norm(topic.resume_from_committed_offsets(spark, folder).collect()) == _norm(want)
