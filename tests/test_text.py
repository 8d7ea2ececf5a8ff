"""Line splitting at unusual ends."""

from pyspark.sql import functions as F

from boxstream.functions.text import split_lines, split_payload_lines


def test_last_line_of_a_unicode_separator_stays(spark):
    rows = spark.createDataFrame([("a\n ",), ("a\n\u0085",), ("a\n",)], "t string")
    for split in (split_lines, split_payload_lines):
        assert [r[0] for r in rows.select(split(F.col("t"))).collect()] == [["a", " "], ["a", "\u0085"], ["a"]]


def test_only_payloads_with_a_line_break_are_split(spark):
    cases = {None: None, "": [""], "a": ["a"], "a b": ["a b"], "a\n": ["a"], "\n": [""], "a\r\nb": ["a", "b"], "a\rb\n\nc\r": ["a", "b", "", "c"]}
    found = spark.createDataFrame([(t,) for t in cases], "t string").select("t", split_payload_lines(F.col("t")).alias("lines"))
    assert {r.t: r.lines for r in found.collect()} == cases
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < plan.find("Contains(t") < plan.find("split(t")
