"""Log files, the raw archive and schema discovery."""

import gzip
import json
from collections import Counter
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F

from boxstream.operators.infer import infer_field_kinds
from boxstream.operators.logs import log_lines, unreadable_files
from boxstream.plans import archive, logs
from boxstream.schema import LOG_FILE_SCHEMA, STORED_FIELDS
from tests import model
from tests.conftest import data


def _files(spark, entries):
    when = datetime(2026, 3, 1)
    rows = [(p, when, len(b), bytearray(b)) for p, b in entries]
    return spark.createDataFrame(rows, LOG_FILE_SCHEMA)


# Made-up log files covering line ends, hidden names, gzip, byte-order marks and bad bytes.
TREE = [
    ("/logs/a.txt", b"a\r\nb\rc\n\nd"),
    ("/logs/x/y/b.log", b"deep\n"),
    ("/logs/empty", b""),
    ("/logs/_u", b"hidden\n"),
    ("/logs/x/.h", b"hidden\n"),
    ("/logs/z.gz", gzip.compress(b"zip\n")),
    ("/logs/bom", b"\xef\xbb\xbfB\n"),
    ("/logs/bad", b"q\xffq\n"),
    ("/logs/cut", b"first\nsecond half"),
]


def test_scan_edge_cases(spark):
    files = _files(spark, TREE + [("/logs/b.gz", b"not gzip\n")])
    got = sorted(tuple(r) for r in log_lines(files, skip_unreadable=True).collect())
    assert got == sorted([
        ("/logs/a.txt", 1, "a"), ("/logs/a.txt", 2, "b"), ("/logs/a.txt", 3, "c"), ("/logs/a.txt", 4, ""),
        ("/logs/a.txt", 5, "d"), ("/logs/x/y/b.log", 1, "deep"), ("/logs/z.gz", 1, "zip"), ("/logs/bom", 1, "B"),
        ("/logs/bad", 1, "q\ufffdq"), ("/logs/cut", 1, "first"), ("/logs/cut", 2, "second half"),
    ])
    assert [r.path for r in unreadable_files(files).collect()] == ["/logs/b.gz"]
    # A full scan reads a misnamed file as it stands and fails where compressed data breaks off.
    assert sorted(tuple(r) for r in log_lines(files, skip_unreadable=False).collect()) == sorted([*got, ("/logs/b.gz", 1, "not gzip")])
    broken = _files(spark, TREE + [("/logs/c.gz", gzip.compress(b"one\ntwo\n" * 50)[:-12])])
    with pytest.raises(Exception, match="cannot read log file /logs/c.gz"):
        log_lines(broken, skip_unreadable=False).collect()


def test_damaged_and_padded_gzip(spark):
    # Made-up files: one with a wrong checksum, one with zero bytes after each of two members.
    whole = gzip.compress(b"one\ntwo\n" * 40_000)
    wrong = whole[:-8] + b"\1\2\3\4" + whole[-4:]
    padded = gzip.compress(b"a\n") + b"\0" * 9 + gzip.compress(b"b\n") + b"\0" * 512
    files = _files(spark, [("/logs/wrong.gz", wrong), ("/logs/padded.gz", padded)])
    got = Counter(r.path for r in log_lines(files).collect())
    assert got == {"/logs/wrong.gz": 80_000, "/logs/padded.gz": 2}
    assert [r.path for r in unreadable_files(files).collect()] == ["/logs/wrong.gz"]


def test_deeply_nested_line_is_ignored_by_schema_discovery(spark):
    # Made-up lines.
    lines = spark.createDataFrame([("[" * 10_000,), ('{"a": 1}',)], "value string")
    assert [r[0] for r in infer_field_kinds(lines).collect()] == ["a"]


def test_truncated_gzip_keeps_complete_lines(spark):
    blob = gzip.compress(b"one\ntwo\nthree\n" * 50)[:-12]
    got = log_lines(_files(spark, [("/logs/t.gz", blob)]), skip_unreadable=True).collect()
    assert [r.line for r in got][:3] == ["one", "two", "three"]
    assert all(r.line in ("one", "two", "three") for r in got)


def _python_lines(rows, misnamed=False):
    out = []
    for r in rows:
        name = r["path"].rsplit("/", 1)[-1]
        if name.startswith(("_", ".")):
            continue
        blob = bytes(r["content"])
        if r["path"].endswith(".gz") and not (misnamed and blob[:2] != b"\x1f\x8b"):
            try:
                blob = gzip.decompress(blob)
            except (OSError, EOFError):
                continue
        text = blob.decode("utf-8", errors="replace")
        if text.startswith("\ufeff"):
            text = text[1:]
        lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        if text.endswith(("\n", "\r")):
            lines = lines[:-1]
        if text == "":
            lines = []
        out += [(r["path"], i + 1, line) for i, line in enumerate(lines)]
    return sorted(out)


def test_scan_table_matches_python(spark, folder):
    rows = logs.log_files(spark, folder).collect()
    assert sorted(tuple(r) for r in logs.scan_skip_unreadable(spark, folder).collect()) == _python_lines(rows)


def test_full_scan_matches_python(spark, folder):
    rows = logs.log_files(spark, folder).collect()
    assert sorted(tuple(r) for r in logs.scan_log_tree(spark, folder).collect()) == _python_lines(rows, misnamed=True)


def test_publish_lines(spark, folder):
    lines = logs.scan_skip_unreadable(spark, folder)
    published = logs.publish_log_files(spark, folder)
    assert Counter(r.value for r in published.collect()) == Counter(r.line for r in lines.collect())
    assert {(r.topic, r.key) for r in published.collect()} == {("device_events", None)}
    assert logs.publish_log_files(spark, folder, appkey=False).count() == 0


def test_end_to_end_from_logs(spark, folder):
    line_rows = logs.scan_skip_unreadable(spark, folder).collect()
    merged = {r["row_key"]: model.state_fields(r) for r in logs.device_state(spark, folder).collect()}
    best = {}
    for r in line_rows:
        for element, parsed, text in model.split(r.line):
            status, fields = model.classify(parsed, text)
            if status == "ok":
                k = model.row_key(fields)
                order = (r.path.encode("utf-8"), r.line_no, element)
                if k not in best or order > best[k][0]:
                    best[k] = (order, fields)
    merged.update({k: f for k, (_, f) in best.items()})
    want = sorted(row for k, f in merged.items() for row in model.field_rows(k, f))
    assert sorted(tuple(r) for r in logs.end_to_end_from_logs(spark, folder).collect()) == want


def test_rebuild_from_archive(spark, folder):
    lines = archive.archive_lines(spark, folder).collect()
    by_key = {}
    for r in lines:
        for element, parsed, text in model.split(r.value):
            status, fields = model.classify(parsed, text)
            if status == "ok":
                by_key.setdefault(model.row_key(fields), []).append((r.batch_ms, fields))
    got = {}
    for r in archive.rebuild_devices_from_archive(spark, folder).collect():
        got.setdefault(r.row_key, {})[r.field] = (r.value, r.batch_ms)
    assert set(got) == set(by_key)
    for k, evs in by_key.items():
        top = max(b for b, _ in evs)
        candidates = [{n: model.as_text(n, f[n]) for n in STORED_FIELDS} for b, f in evs if b == top]
        values = {n: v for n, (v, _) in got[k].items()}
        assert {b for _, b in got[k].values()} == {top}
        assert values in candidates


def test_infer_kinds_made_up_lines(spark):
    # Made-up archive lines: objects, arrays of objects, fragments and mixed kinds.
    lines = [
        '{"a": 1, "b": true, "c": "x", "d": {"k": 1}, "e": [1], "f": null, "g": 1.5, "h": 1}',
        ' [{"a": 2, "UUID": "u"}, {"h": 2.5, "i": 9223372036854775808}] ',
        '  "adType":"ad1",', "}", "", "   ", '{"a": 1', "[1, 2]", "{'q': 1}", '{"b": false, "c": 3, "j": null}',
    ]
    df = spark.createDataFrame([(1, s) for s in lines], "batch_ms bigint, value string")
    got = {r.field_name: r.kind for r in infer_field_kinds(df).collect()}
    assert got == {"a": "bigint", "b": "boolean", "c": "string", "d": "struct", "e": "array", "f": "string",
                   "g": "double", "h": "double", "UUID": "string", "i": "double", "j": "string"}


def test_infer_archive_covers_declared_fields(spark, folder):
    got = {r.field_name: r.kind for r in archive.infer_json_schema(spark, folder).collect()}
    assert got["cid"] == "bigint" and got["isVip"] == "boolean" and got["uuid"] == "string"


def _duck(folder, sql, tables):
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def test_volume_matches_sql(spark, folder):
    want = sorted(_duck(folder, archive.VOLUME_BY_ARCHIVE_BATCH_SQL, ["archive_lines"]))
    assert sorted(tuple(r) for r in archive.volume_by_archive_batch(spark, folder).collect()) == want


def test_report_matches_sql(spark, folder, tmp_path):
    delivered = []
    got = archive.report_archive_volume(spark, folder, report_log=str(tmp_path / "log"), deliver=delivered.append).collect()
    want = _duck(folder, archive.REPORT_ARCHIVE_VOLUME_SQL, ["archive_lines"])
    assert [tuple(r) for r in got] == [tuple(r) for r in want]
    assert json.loads(delivered[0]) == {"dataHash": "", "dataType": "101", "dataAmount": got[0].dataAmount}
    assert spark.read.json(str(tmp_path / "log")).count() == 1


def test_count_lines_matches_sql(spark, folder):
    want = _duck(folder, archive.COUNT_LINES_SQL, ["archive_lines"])
    assert [tuple(r) for r in archive.count_lines(spark, folder).collect()] == [tuple(r) for r in want]


def test_text_source_reader_matches_binary_listing(spark, tmp_path):
    import os
    from boxstream.sources.logs import list_log_files, read_log_lines

    tree = list(TREE)
    tree.append(("/logs/many/long.log", b"".join(b"line %d\n" % i for i in range(5000))))
    for path, blob in tree:
        target = tmp_path / path.lstrip("/")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(blob)
    root = str(tmp_path / "logs")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        by_text = sorted((os.path.basename(r.path), r.line_no, r.line) for r in read_log_lines(spark, root).collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_binary = sorted((os.path.basename(r.path), r.line_no, r.line)
                       for r in log_lines(list_log_files(spark, root)).collect())
    assert by_text == by_binary
    assert ("long.log", 5000, "line 4999") in by_text
