"""Streaming ingest: topic records into the raw archive and the keyed device table.

Each micro-batch (every 60 seconds by default) goes through one
foreachBatch function:

    empty batch?  -> write nothing
    archive       -> root/archive/batch_id=N      raw payload lines, as text
    rejects       -> root/rejects/batch_id=N      events that failed validation, with the reason
    changes       -> root/changes/batch_id=N      the batch's last accepted event per row key
    batch log     -> root/batches/batch_id=N      one row: the batch's wall-clock stamp

Every output overwrites its own batch_id folder, so a batch replayed after a
crash (foreachBatch is at-least-once) rewrites its outputs in place; the
batch log is written last and marks the batch complete. The checkpoint lives
under the output root, and a run refuses to start when outputs exist
without it, since a new checkpoint would restart batch ids at 0.

The device table is never rewritten per batch: readers merge the newest
snapshot with the changes of later logged batches, so the cost of a batch
follows the batch, not the table. compact() saves that merge as the next
snapshot.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxstream.files import file_system, has_entries, path_exists
from boxstream.functions.keys import device_key
from boxstream.functions.text import split_payload_lines
from boxstream.operators.devices import ARRIVAL_ORDER, ROW_ORDER, latest_per_key
from boxstream.operators.events import REJECT_STATUSES, RECORD_ID, classify_events, topic_records
from boxstream.schema import STORED_FIELDS
from boxstream.streaming.held import held_records

DEFAULT_INTERVAL = "60 seconds"


@dataclass(frozen=True)
class IngestLayout:
    """Folders of one ingest job below its output root."""

    root: str

    @property
    def archive(self) -> str:
        return f"{self.root}/archive"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def changes(self) -> str:
        return f"{self.root}/changes"

    @property
    def batches(self) -> str:
        return f"{self.root}/batches"

    @property
    def snapshots(self) -> str:
        return f"{self.root}/snapshots"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def batch_dir(self, kind: str, batch_id: int) -> str:
        return f"{getattr(self, kind)}/batch_id={batch_id}"


def check_can_start(spark: SparkSession, layout: IngestLayout) -> None:
    """Refuse to start when batch outputs exist but their checkpoint does not."""
    outputs = [layout.archive, layout.rejects, layout.changes, layout.batches]
    if any(has_entries(spark, p) for p in outputs) and not has_entries(spark, layout.checkpoint):
        raise RuntimeError(
            f"outputs under {layout.root} exist without their checkpoint {layout.checkpoint}; "
            "a new checkpoint would restart batch ids and overwrite earlier batches"
        )


def stamped_records(messages: DataFrame) -> DataFrame:
    """Topic records as text, each labelled with its batch's wall clock in epoch milliseconds.

    current_timestamp() in a micro-batch is the batch's own timestamp, kept
    in the offset log, so all rows of a batch share one stamp and a replayed
    batch gets the same stamp again.
    """
    return topic_records(messages).withColumn("batch_ms", F.unix_millis(F.current_timestamp()))


def archive_lines(records: DataFrame) -> DataFrame:
    """The text lines a raw archive stores for records: each payload split at line breaks."""
    return records.select(F.explode(split_payload_lines(F.col("value"))).alias("value"))


def write_archive(records: DataFrame, layout: IngestLayout, batch_id: int) -> None:
    archive_lines(records).write.mode("overwrite").text(layout.batch_dir("archive", batch_id))


def batch_events(records: DataFrame, required: Sequence[str] = STORED_FIELDS) -> DataFrame:
    return classify_events(records.select(*RECORD_ID, "timestamp", "value"), required=required)


def write_rejects(events: DataFrame, layout: IngestLayout, batch_id: int) -> None:
    rejects = events.where(F.col("status").isin(*REJECT_STATUSES)).select(
        "partition", "offset", "element", "timestamp", F.col("event").alias("value"), F.col("status").alias("reason")
    )
    rejects.write.mode("overwrite").parquet(layout.batch_dir("rejects", batch_id))


def write_changes(events: DataFrame, layout: IngestLayout, batch_id: int) -> None:
    accepted = events.where(F.col("status") == "ok").withColumn("row_key", device_key())
    winners = latest_per_key(accepted).select("row_key", *STORED_FIELDS, *ROW_ORDER, "element")
    winners.write.mode("overwrite").parquet(layout.batch_dir("changes", batch_id))


def write_batch_log(records: DataFrame, layout: IngestLayout, batch_id: int) -> None:
    log = records.agg(F.max("batch_ms").alias("batch_ms"), F.count(F.lit(1)).alias("records"))
    log.coalesce(1).write.mode("overwrite").parquet(layout.batch_dir("batches", batch_id))


def process_batch(
    batch: DataFrame,
    batch_id: int,
    layout: IngestLayout,
    required: Sequence[str] = STORED_FIELDS,
    steps: Sequence[str] = ("archive", "rejects", "changes", "log"),
) -> None:
    """Write one micro-batch to every sink, or nothing when it is empty.

    Copies of a record inside the batch are dropped. Events are parsed once for
    all sinks.
    """
    if unknown := set(steps) - {"archive", "rejects", "changes", "log"}:
        raise ValueError(f"unknown ingest steps {sorted(unknown)}")
    with held_records(batch) as records:
        if records is None:
            return
        if "archive" in steps:
            write_archive(records, layout, batch_id)
        if "rejects" in steps or "changes" in steps:
            events = batch_events(records, required).where("status != 'blank'").persist(StorageLevel.MEMORY_AND_DISK)
            try:
                if "rejects" in steps:
                    write_rejects(events, layout, batch_id)
                if "changes" in steps:
                    write_changes(events, layout, batch_id)
            finally:
                events.unpersist()
        if "log" in steps:
            write_batch_log(records, layout, batch_id)


def start_ingest(
    messages: DataFrame,
    root: str,
    interval: str | None = DEFAULT_INTERVAL,
    available_now: bool = False,
    required: Sequence[str] = STORED_FIELDS,
    batch_function: Callable[[DataFrame, int], None] | None = None,
    steps: Sequence[str] = ("archive", "rejects", "changes", "log"),
) -> StreamingQuery:
    """Start the ingest of a topic stream (Kafka-shaped records) into `root`.

    By default a batch is cut every 60 seconds of processing time and the
    query runs until stopped; available_now processes what is there and stops,
    for backfills and tests. The checkpoint under `root` lets a restart
    resume after the last committed batch.
    """
    spark = messages.sparkSession
    layout = IngestLayout(root)
    check_can_start(spark, layout)
    fn = batch_function or (lambda df, batch_id: process_batch(df, batch_id, layout, required, steps))
    writer = stamped_records(messages).writeStream.foreachBatch(fn).option("checkpointLocation", layout.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def logged_batches(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """The batch log: batch_id, batch_ms, records; only completed batches appear."""
    if not path_exists(spark, layout.batches):
        return spark.createDataFrame([], "batch_id int, batch_ms bigint, records bigint")
    return spark.read.parquet(layout.batches).select("batch_id", "batch_ms", "records")


def read_archive(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Archived lines with their batch_id, for batches in the batch log."""
    if not path_exists(spark, layout.archive):
        return spark.createDataFrame([], "batch_id bigint, value string")
    archive = spark.read.text(layout.archive)
    done = logged_batches(spark, layout).select("batch_id")
    return archive.join(done, "batch_id", "left_semi").select(F.col("batch_id").cast("bigint"), "value")


def _folders(spark: SparkSession, path: str) -> set[int]:
    """Numbers of the batches that have a folder below `path`."""
    fs, p = file_system(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []
    return {int(name.split("=", 1)[1]) for name in names if name.startswith("batch_id=")}


def check_archive(spark: SparkSession, layout: IngestLayout) -> None:
    """Raise an error unless every logged batch has its archive folder and every folder its log entry.

    A folder without an entry is what a run leaves that stopped inside a batch;
    the restarted job writes it again. A logged batch without its folder has lost
    data. Only names of folders are compared, one for each batch.
    """
    archived, logged = _folders(spark, layout.archive), _folders(spark, layout.batches)
    if archived != logged:
        raise RuntimeError(
            f"archive and batch log under {layout.root} differ: logged batches without a folder "
            f"{sorted(logged - archived)}, folders without a log entry {sorted(archived - logged)}"
        )


def batch_outputs(spark: SparkSession, root: str, batches: int) -> DataFrame:
    """What each of the first `batches` batches left behind: one row per batch, empty ones included.

    Result: batch_id, has_archive, archive_lines, rejects, devices (row keys with
    an accepted event) and log_entries.
    """
    layout = IngestLayout(root)
    archived = sorted(_folders(spark, layout.archive))
    counts = spark.range(batches).select(F.col("id").alias("batch_id"), F.col("id").isin(archived).alias("has_archive"))
    for name, path in (("archive_lines", layout.archive), ("rejects", layout.rejects), ("devices", layout.changes), ("log_entries", layout.batches)):
        if not has_entries(spark, path):
            counts = counts.withColumn(name, F.lit(0).cast("long"))
            continue
        rows = spark.read.text(path) if path == layout.archive else spark.read.parquet(path)
        per_batch = rows.groupBy(F.col("batch_id").cast("long").alias("batch_id")).agg(F.count("*").alias(name))
        counts = counts.join(per_batch, "batch_id", "left").withColumn(name, F.coalesce(name, F.lit(0)))
    return counts


def read_rejects(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Rejected events of logged batches."""
    rejects = spark.read.parquet(layout.rejects)
    return rejects.join(logged_batches(spark, layout).select("batch_id"), "batch_id", "left_semi")


def _latest_snapshot(spark: SparkSession, layout: IngestLayout) -> tuple[str, int] | None:
    fs, p = file_system(spark, layout.snapshots)
    if not fs.exists(p):
        return None
    best = None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("upto=") and fs.exists(status.getPath().suffix("/_SUCCESS")):
            upto = int(name.split("=", 1)[1])
            if best is None or upto > best[1]:
                best = (status.getPath().toString(), upto)
    return best


def _table_rows(spark: SparkSession, root: str, initial: DataFrame | None) -> DataFrame:
    """The device table's rows with the order columns of the event that wrote each, and from_event.

    Events of a snapshot and later changes compete by arrival order, so it makes
    no difference when a snapshot was taken. Only rows of the initial table
    (from_event 0) give way to every event. A snapshot that no batch has followed
    is the table: it is read as it is, not merged again.
    """
    layout = IngestLayout(root)
    columns = ["row_key", *STORED_FIELDS, *ARRIVAL_ORDER, "from_event"]
    snap = _latest_snapshot(spark, layout)
    upto, parts = -1, []
    if snap is not None:
        upto = snap[1]
        parts.append(spark.read.parquet(snap[0]))
        if max(_folders(spark, layout.batches), default=-1) <= upto:
            return parts[0].select(columns)
    elif initial is not None:
        missing = {c: F.lit(None).cast("int") for c in ARRIVAL_ORDER if c not in initial.columns}
        parts.append(initial.withColumns({**missing, "from_event": F.lit(0)}))
    if path_exists(spark, layout.changes):
        done = logged_batches(spark, layout).where(F.col("batch_id") > upto).select("batch_id")
        changes = spark.read.parquet(layout.changes).where(F.col("batch_id") > upto)
        parts.append(changes.join(done, "batch_id", "left_semi").withColumn("from_event", F.lit(1)))
    if not parts:
        from boxstream.schema import device_table_schema

        empty = spark.createDataFrame([], device_table_schema())
        return empty.withColumns({c: F.lit(0) for c in columns if c not in empty.columns})
    rows = parts[0].select(columns)
    for part in parts[1:]:
        rows = rows.unionByName(part.select(columns))
    return latest_per_key(rows, order=["from_event", *ARRIVAL_ORDER])


def read_device_table(spark: SparkSession, root: str, initial: DataFrame | None = None) -> DataFrame:
    """The device table: the newest complete snapshot (or `initial`) merged with later logged changes."""
    return _table_rows(spark, root, initial).select("row_key", *STORED_FIELDS, *ROW_ORDER)


def compact(spark: SparkSession, root: str, initial: DataFrame | None) -> str | None:
    """Save the current device table as the next snapshot; returns its folder.

    The snapshot goes to a new folder named for the last batch it covers and
    counts only once its _SUCCESS marker exists, so readers never see a
    half-written table. `initial` is the table that the ingest started from,
    None if there was none: it becomes part of the snapshot, and readers no
    longer look at it.
    """
    layout = IngestLayout(root)
    last = logged_batches(spark, layout).agg(F.max("batch_id").alias("m")).first()["m"]
    if last is None:
        return None
    target = f"{layout.snapshots}/upto={int(last)}"
    current = _latest_snapshot(spark, layout)
    if current is not None and current[1] == int(last):
        return target
    _table_rows(spark, root, initial).write.mode("overwrite").parquet(target)
    return target
