"""Jobs that build, merge and export the keyed device table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxstream.operators import quality
from boxstream.operators.cells import encoded_rows, to_cells
from boxstream.operators.devices import (
    ARRIVAL_ORDER,
    ROW_ORDER,
    changed_fields,
    device_rows,
    field_rows,
    latest_per_key,
    latest_rows,
    merge_device_table,
)
from boxstream.operators.events import EVENT_ID, accepted_events, topic_events
from boxstream.plans.topic import OFFSETS, accepted, messages
from boxstream.schema import KEY_FIELDS, STORED_FIELDS
from boxstream.session import new_work_dir
from boxstream.sinks.tables import write_table
from boxstream.sources.tables import read_table
from boxstream.sources.topic import after_committed, positions_after

STATE = "device_state"

_ROW_IDS = ["row_key"]


def device_state(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, STATE)


def table_rows(table: DataFrame) -> DataFrame:
    """A device table in field-row form: row_key, field, value as text, and the row's order columns."""
    return field_rows(table, _ROW_IDS, STORED_FIELDS, after=ROW_ORDER)


def latest_per_device(spark: SparkSession, folder: str) -> DataFrame:
    """The last accepted event per row key by arrival order, ignoring event time."""
    return table_rows(device_rows(latest_per_key(accepted(spark, folder))))


def latest_per_device_pair(spark: SparkSession, folder: str) -> DataFrame:
    """The last accepted event per exact (uuid, androidId) pair; colliding pairs stay apart."""
    winners = latest_per_key(accepted(spark, folder), keys=list(KEY_FIELDS))
    pairs = winners.select(F.col("uuid").alias("_uuid"), F.col("androidId").alias("_androidId"),
                           "row_key", *STORED_FIELDS, *ROW_ORDER)
    rows = field_rows(pairs, ["_uuid", "_androidId", "row_key"], STORED_FIELDS, after=ROW_ORDER)
    return rows.withColumnRenamed("_uuid", "uuid").withColumnRenamed("_androidId", "androidId")


def latest_per_device_by_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Per row key, the accepted event with the greatest time; among equal times the later arrival."""
    winners = latest_per_key(accepted(spark, folder), order=["time", *ARRIVAL_ORDER])
    return table_rows(device_rows(winners))


def late_winner_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Row keys whose arrival winner is older in event time than another of their accepted events."""
    return quality.late_winners(accepted(spark, folder))


def recent_versions_per_device(spark: SparkSession, folder: str, versions: int = 3) -> DataFrame:
    """The last three accepted events per row key: version 1 the last, 2 the one before, 3 before that."""
    events = accepted(spark, folder).select("row_key", *EVENT_ID, "timestamp", "time")
    # Copies of a record tie in arrival order, so dense_rank gives them one version;
    # the rows stay partitioned by row_key, so dropping the copies needs no second shuffle.
    kept = latest_rows(events, ["row_key"], ARRIVAL_ORDER, n=versions, rank="version", ties=True)
    kept = kept.dropDuplicates(["row_key", *EVENT_ID])
    return kept.select("row_key", F.col("version").cast("int"), "partition", "offset", "element", "timestamp", "time")


def upsert_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Write device_state merged with the accepted events of the topic as a new table; its field rows."""
    merged = merge_device_table(device_state(spark, folder), accepted(spark, folder))
    return table_rows(write_table(merged, new_work_dir(spark, "devices")))


def upsert_devices_relaxed(spark: SparkSession, folder: str) -> DataFrame:
    """The merge when only the key fields are required: a missing value replaces the old one with null."""
    merged = merge_device_table(device_state(spark, folder), accepted(spark, folder, required=KEY_FIELDS))
    return table_rows(write_table(merged, new_work_dir(spark, "devices")))


def upsert_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Per row key of the merged table: inserted, replaced or kept, with its accepted events."""
    return quality.upsert_effects(device_state(spark, folder), accepted(spark, folder))


def device_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The fields of device_state that a merge of the topic's accepted events changes, with old and new value."""
    return changed_fields(device_state(spark, folder), latest_per_key(accepted(spark, folder)))


def upsert_after_committed_offsets(spark: SparkSession, folder: str, group_id: str = "device-ingest") -> DataFrame:
    """Merge only the records past the group's stored positions into device_state.

    See apply_new_records; the new table and positions go to a fresh folder.
    """
    table, _ = _run_for_group(spark, folder, group_id)
    return table_rows(table)


def commit_consumer_offsets(spark: SparkSession, folder: str, group_id: str = "device-ingest") -> DataFrame:
    """The stored positions of all groups after the group's run, with the records that it read.

    The run is that of upsert_after_committed_offsets(); the next one goes on where it ended.
    """
    _, positions = _run_for_group(spark, folder, group_id)
    return positions


def _run_for_group(spark: SparkSession, folder: str, group_id: str) -> tuple[DataFrame, DataFrame]:
    positions = read_table(spark, folder, OFFSETS)
    return apply_new_records(device_state(spark, folder), messages(spark, folder), positions, group_id, new_work_dir(spark, "devices"))


def apply_new_records(state: DataFrame, records: DataFrame, positions: DataFrame, group_id: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the merged device table to out/table, then the new positions to out/positions; returns both.

    A run that stops in between has stored no positions, so the next one reads
    the same records again, which gives the same table.
    """
    new = after_committed(records, positions, group_id)
    table = write_table(merge_device_table(state, accepted_events(topic_events(new))), f"{out}/table")
    return table, write_table(positions_after(positions, records, group_id), f"{out}/positions")


def encode_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored value of device_state as the bytes a key-value store keeps."""
    return encoded_rows(device_state(spark, folder))


def export_device_cells(spark: SparkSession, folder: str) -> DataFrame:
    """device_state as key-value cells in family f1; a null value gives no cell."""
    return to_cells(device_state(spark, folder))


def rows_by_uuid(state: DataFrame, uuid: str) -> DataFrame:
    """Rows whose row_key starts with uuid + '_' (exact text), as a key-ordered store's prefix scan.

    The prefix is a literal, so the filter reaches the Parquet reader as a
    pushed StringStartsWith and row groups outside the prefix are skipped.
    """
    hits = state.where(F.col("row_key").startswith(uuid + "_"))
    return table_rows(hits)


def device_rows_by_uuid(spark: SparkSession, folder: str, uuid: str | None = None) -> DataFrame:
    """Rows of one install id by row-key prefix, 65 field rows per matching row.

    Without a uuid, the smallest install id in the table is looked up.
    """
    state = device_state(spark, folder)
    if uuid is None:
        first = state.agg(F.min("uuid").alias("u")).first()
        uuid = first["u"] if first is not None else None
        if uuid is None:
            return table_rows(state.limit(0))
    return rows_by_uuid(state, uuid)

