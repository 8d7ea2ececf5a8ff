"""Jobs over the raw text archive (archive_lines: batch_ms, value)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxstream.operators.archive_hash import data_hash as hash_of_days, day_hashes
from boxstream.operators.devices import field_rows, latest_rows
from boxstream.operators.events import accepted_events, classify_events
from boxstream.operators.infer import infer_field_kinds
from boxstream.operators.volume import count_lines as count_archive_lines, volume_by_batch, volume_report
from boxstream.schema import STORED_FIELDS
from boxstream.session import new_work_dir
from boxstream.sinks.archive import compact_by_day
from boxstream.sinks.report import append_report, deliver_report
from boxstream.sinks.tables import write_table
from boxstream.sources.tables import read_table

ARCHIVE = "archive_lines"


def archive_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ARCHIVE)


def volume_by_archive_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and UTF-8 bytes of every archive batch folder."""
    return volume_by_batch(archive_lines(spark, folder))


VOLUME_BY_ARCHIVE_BATCH_SQL = """
SELECT batch_ms, count(*) AS lines, coalesce(sum(octet_length(encode("value"))), 0) AS bytes
FROM archive_lines
GROUP BY batch_ms
"""


def count_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived line, blank, fragment, malformed and repeated ones included: one row, `lines`."""
    return count_archive_lines(archive_lines(spark, folder))


COUNT_LINES_SQL = "SELECT count(*) AS lines FROM archive_lines"


def report_archive_volume(
    spark: SparkSession,
    folder: str,
    data_hash: str = "",
    data_type: str = "101",
    report_log: str | None = None,
    deliver=None,
) -> DataFrame:
    """Count every archived line and render the count as a volume report.

    The report is appended to `report_log` (a fresh folder under the work
    root when not given) and handed to `deliver` when one is supplied.
    """
    # Written once, so that the log, the delivery and the result share one count.
    report = write_table(volume_report(archive_lines(spark, folder), data_hash, data_type), new_work_dir(spark, "volume-report"))
    append_report(report, report_log or new_work_dir(spark, "volume-reports"))
    if deliver is not None:
        deliver_report(report, deliver)
    return report


REPORT_ARCHIVE_VOLUME_SQL = """
SELECT '' AS "dataHash", '101' AS "dataType", CAST(count(*) AS VARCHAR) AS "dataAmount",
       '{"dataHash":"","dataType":"101","dataAmount":"' || CAST(count(*) AS VARCHAR) || '"}' AS report
FROM archive_lines
"""


def archive_hash(spark: SparkSession, folder: str, report_log: str | None = None, deliver=None) -> DataFrame:
    """Hashes of the archive per day and as a whole, and a volume report that carries the latter.

    With them the report's receiver can tell whether a copy of the archive is
    complete and unchanged, and if not, which days differ.
    """
    days = write_table(day_hashes(archive_lines(spark, folder)), new_work_dir(spark, "archive-hashes"))
    whole = hash_of_days(days)
    report_archive_volume(spark, folder, data_hash=whole, report_log=report_log, deliver=deliver)
    return days.withColumn("data_hash", F.lit(whole))


def compact_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The archive's folders per minute merged into one per UTC day, read back."""
    return compact_by_day(archive_lines(spark, folder), new_work_dir(spark, "archive"))


def infer_json_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Field names and JSON value kinds found in the archive's object and array-of-object lines."""
    return infer_field_kinds(archive_lines(spark, folder))


def rebuild_devices_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The device table rebuilt from the archive alone: per row key an accepted event of its last batch.

    Among events of the same batch any one may win; ties are broken by a
    hash of the event text and its element so that a recomputed task picks
    the same event.
    """
    events = accepted_events(classify_events(archive_lines(spark, folder)))
    ranked = events.withColumn("_tie", F.xxhash64("event"))
    winners = latest_rows(ranked, ["row_key"], ["batch_ms", "_tie", "element"])
    return field_rows(winners, ["row_key"], STORED_FIELDS, after=["batch_ms"])
