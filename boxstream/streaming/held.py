"""Micro-batches held while several outputs are written from them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from boxstream.operators.events import distinct_records, repeated_slots


@contextmanager
def held_records(batch: DataFrame) -> Iterator[DataFrame | None]:
    """The distinct records of a batch, or None if it has none.

    The source is read once and copies are looked for once, however often the
    records are used. The slots of copies are held before anything else reads the
    batch: several scans of a batch that is not held yet would each read the source.
    They are few enough to be broadcast, so one partition holds them.
    """
    raw = batch.persist(StorageLevel.MEMORY_AND_DISK)
    repeated = repeated_slots(raw).coalesce(1).persist(StorageLevel.MEMORY_AND_DISK)
    records = distinct_records(raw, repeated).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        repeated.count()
        found = records.count()
        repeated.unpersist()
        raw.unpersist()
        yield records if found else None
    finally:
        repeated.unpersist()
        raw.unpersist()
        records.unpersist()
