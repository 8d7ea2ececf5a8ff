"""Caller-supplied SQL over every parsed micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from boxstream.operators.events import RECORD_ID, classify_events, topic_records
from boxstream.streaming.held import held_records

VIEW = "batch_events"

# Default statement: the batch's events per validation status.
DEFAULT_SQL = f"SELECT status, count(*) AS events FROM {VIEW} GROUP BY status"


def run_sql_on_batch(batch: DataFrame, batch_id: int, out: str, sql: str) -> None:
    """Parse the batch, register it as a view in the batch's own session and store the SQL result."""
    with held_records(batch) as records:
        if records is None:
            return
        events = classify_events(records.select(*RECORD_ID, "timestamp", "value"))
        events.createOrReplaceTempView(VIEW)
        result = events.sparkSession.sql(sql)
        result.write.mode("overwrite").parquet(f"{out}/results/batch_id={batch_id}")


def start_sql_over_batches(messages: DataFrame, out: str, sql: str | None = None,
                           available_now: bool = False, interval: str = "60 seconds") -> StreamingQuery:
    """Start a stream that runs `sql` over every batch of parsed topic events."""
    statement = sql or DEFAULT_SQL
    writer = topic_records(messages).writeStream.foreachBatch(
        lambda df, batch_id: run_sql_on_batch(df, batch_id, out, statement)
    ).option("checkpointLocation", f"{out}/_checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
