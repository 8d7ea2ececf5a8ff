"""Jobs over the topic records table (device_messages).

Every job takes a SparkSession and the folder that holds the tables, reads
whole tables and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxstream.operators import quality
from boxstream.operators.devices import field_rows
from boxstream.operators.events import (
    EVENT_ID,
    REJECT_STATUSES,
    accepted_events,
    classify_events,
    distinct_records,
    split_payloads,
    topic_events,
    topic_records,
)
from boxstream.functions.keys import device_key
from boxstream.schema import EVENT_FIELD_NAMES, KEY_FIELDS, STORED_FIELDS
from boxstream.session import new_work_dir
from boxstream.sinks.tables import write_table
from boxstream.sources.tables import read_table
from boxstream.sources.topic import after_committed, decode_records

MESSAGES = "device_messages"
OFFSETS = "consumer_offsets"


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MESSAGES)


def classified(spark: SparkSession, folder: str, required=STORED_FIELDS) -> DataFrame:
    """Every event of the topic table, classified (copies of a record not yet removed)."""
    return topic_events(messages(spark, folder), required=required)


def accepted(spark: SparkSession, folder: str, required=STORED_FIELDS) -> DataFrame:
    """Accepted events with their row key (copies not removed: they tie and change no winner)."""
    return accepted_events(classified(spark, folder, required))


def message_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's payload as text with its order columns; null payloads dropped, copies once."""
    recs = distinct_records(topic_records(messages(spark, folder)))
    return recs.select("partition", "offset", "timestamp", "value")


MESSAGE_VALUES_SQL = """
SELECT DISTINCT "partition", "offset", "timestamp", decode("value") AS "value"
FROM device_messages
WHERE "value" IS NOT NULL
"""


def split_array_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """One line per array element (numbered from 0); other payloads pass as element 0."""
    recs = distinct_records(topic_records(messages(spark, folder)))
    return split_payloads(recs).select("partition", "offset", "element", "timestamp", "value")


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with exactly one status: blank, malformed, type_mismatch, missing_key, missing_field or ok."""
    return quality.event_statuses(classified(spark, folder))


def validate_events_relaxed(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses when only uuid and androidId are required; other fields may be missing."""
    return quality.event_statuses(classified(spark, folder, required=KEY_FIELDS))


def validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Events per status, all six present; copies count once, array elements each."""
    return quality.status_counts(spark, classified(spark, folder))


def parse_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-blank event as 68 rows, one per declared field, with its parsed value as text."""
    events = classify_events(distinct_records(topic_records(messages(spark, folder)))).where(F.col("status") != "blank")
    malformed = F.col("status") == "malformed"
    typed = events.select(
        "partition", "offset", "element", "timestamp",
        F.col("status").isin("malformed", "type_mismatch").alias("parse_error"),
        *[F.when(~malformed, F.col(f)).alias(f) for f in EVENT_FIELD_NAMES],
    )
    return field_rows(typed, ["partition", "offset", "element", "timestamp", "parse_error"], EVENT_FIELD_NAMES)


def project_events(spark: SparkSession, folder: str) -> DataFrame:
    """The 65 stored fields of every accepted event, one row per field."""
    events = accepted_events(classify_events(distinct_records(topic_records(messages(spark, folder)))))
    return field_rows(events, ["partition", "offset", "element", "timestamp"], STORED_FIELDS)


def device_key_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Row key of every event that is a JSON object; null when uuid or androidId is missing."""
    events = classified(spark, folder).where(
        F.col("status").isin("type_mismatch", "missing_key", "missing_field", "ok")
    )
    narrow = events.select(*EVENT_ID, "timestamp", "uuid", "androidId").distinct()
    return narrow.select("partition", "offset", "element", "timestamp", "uuid", "androidId",
                         device_key().alias("row_key"))


def reject_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every event that cannot enter the device table, with its text and the reason.

    The rejects are written to a table of their own, which is read back.
    """
    events = classified(spark, folder).where(F.col("status").isin(*REJECT_STATUSES))
    narrow = events.select(*EVENT_ID, "timestamp", F.col("event").alias("value"), F.col("status").alias("reason"))
    rejects = narrow.distinct().select("partition", "offset", "element", "timestamp", "value", "reason")
    return write_table(rejects, new_work_dir(spark, "rejects"))


def key_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Row keys that more than one distinct (uuid, androidId) pair forms."""
    return quality.key_collisions(accepted(spark, folder))


def device_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct devices and accepted events (copies once, array elements each)."""
    return quality.device_counts(accepted(spark, folder))


def approx_devices_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct row keys among accepted events, from a HyperLogLog++ sketch."""
    return quality.approx_device_count(accepted(spark, folder))


def duplicate_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads held by two or more records, with their count and first timestamp."""
    return quality.duplicate_payloads(topic_records(messages(spark, folder)))


DUPLICATE_PAYLOADS_SQL = """
WITH recs AS (
  SELECT DISTINCT "topic", "partition", "offset", "timestamp", decode("value") AS v
  FROM device_messages
  WHERE "value" IS NOT NULL
)
SELECT v AS "value", count(*) AS records, min("timestamp") AS first_timestamp
FROM recs
WHERE NOT regexp_matches(v, '^\\s*$')
GROUP BY v
HAVING count(*) >= 2
"""


def resume_from_committed_offsets(spark: SparkSession, folder: str, group_id: str = "device-ingest") -> DataFrame:
    """Records at or past the group's stored position per partition, keys and values as text."""
    recs = after_committed(messages(spark, folder), read_table(spark, folder, OFFSETS), group_id)
    return decode_records(recs)


RESUME_FROM_COMMITTED_OFFSETS_SQL = """
SELECT CASE WHEN m."key" IS NULL THEN NULL ELSE decode(m."key") END AS "key",
       CASE WHEN m."value" IS NULL THEN NULL ELSE decode(m."value") END AS "value",
       m."topic", m."partition", m."offset", m."timestamp", m."timestampType"
FROM device_messages m
JOIN (SELECT DISTINCT "topic", "partition", committed_offset
      FROM consumer_offsets WHERE group_id = 'device-ingest') o
  ON m."topic" = o."topic" AND m."partition" = o."partition" AND m."offset" >= o.committed_offset
"""
