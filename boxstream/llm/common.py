"""Helpers that the training-data operators share."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from boxstream.session import work_root

# Slots that row filters hash ids into. The slot list is broadcast, so this
# bounds its size: at most 2^20 rows of 8 bytes, whatever the data holds.
SLOTS = 1 << 20
# Bits of a filter for frequent keys, which bound its size to 8 MB.
FILTER_BITS = 1 << 26
# Rows of a few numbers each that one task reads: a few MB.
NARROW_ROWS = 100_000


def cut_lineage(df: DataFrame, rows_per_task: int | None = None) -> DataFrame:
    """Compute df once and keep it in the shared folder named by spark.checkpoint.dir.

    Later steps read the files, so a lost executor costs no recomputation.

    Every task that shuffles leaves files of its own, however few rows it has. With
    rows_per_task, later steps read the result in tasks of about that many rows, or
    in one for each core if that makes more, so that small results in hundreds of
    partitions do not leave more files than data.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(work_root(df.sparkSession))
    if rows_per_task is None:
        return df.checkpoint()
    seen = Observation()
    kept = df.observe(seen, F.count("*").alias("rows")).checkpoint()
    return kept.coalesce(max(context.defaultParallelism, -(-seen.get["rows"] // rows_per_task)))


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, after as many underscores as make it differ from all columns of df."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def _slot(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(SLOTS))


def _slots_of(keys: DataFrame, name: str) -> DataFrame:
    return F.broadcast(keys.select(_slot(F.col(keys.columns[0])).alias(name)).distinct())


def rows_that_may_match(df: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """Rows of df whose key may be among the first column of keys, without a shuffle of df.

    Keys are hashed into a bounded number of slots and the slots that are in
    use are broadcast. No matching row is lost; some others pass, so an exact
    join on the few rows left has to follow. With far more keys than slots
    every row passes and the exact join does all the work.
    """
    slot = unused_name(df, "slot")
    return df.withColumn(slot, _slot(key)).join(_slots_of(keys, slot), slot, "left_semi").drop(slot)


def drop_rows(df: DataFrame, ids: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """Rows of df whose doc_id is not among ids; rows without a doc_id stay.

    Only rows that share a slot with a dropped id are shuffled for the exact
    comparison, so wide rows that clearly stay are passed through in place.
    """
    slot, dropped = unused_name(df, "slot"), unused_name(df, "dropped")
    ids = cut_lineage(ids.select(F.col(doc_id).alias(dropped)).where(F.col(dropped).isNotNull()))
    slotted = df.withColumn(slot, _slot(F.col(doc_id)))
    slots = _slots_of(ids, slot)
    clear = slotted.join(slots, slot, "left_anti").drop(slot)
    unclear = slotted.join(slots, slot, "left_semi").drop(slot)
    return clear.unionByName(unclear.join(ids, F.col(doc_id) == F.col(dropped), "left_anti")).select(*[F.col(f"`{c}`") for c in df.columns])


def short_keys(keys: np.ndarray) -> pa.Array:
    """The lower half of 64-bit keys, for frequent_keys(). Keys that then coincide are counted together, which loses no frequent one."""
    return pa.array(keys.astype(np.uint32).view(np.int32))


def frequent_keys(counts: DataFrame, least: int) -> Broadcast:
    """A filter that every key with a total of at least `least` passes, sent to all executors.

    `counts` has key, as short_keys() gives it, and n. Each key sets one bit.
    """
    bit = F.col("key").bitwiseAND(FILTER_BITS - 1) + 1
    keys = counts.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    parts = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts.toLocalIterator():
        found[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return counts.sparkSession.sparkContext.broadcast(found)


def may_be_frequent(keys: np.ndarray, found: np.ndarray) -> np.ndarray:
    """True for 64-bit keys that pass the filter: all frequent ones and a few others."""
    bit = (keys & np.uint64(FILTER_BITS - 1)).astype(np.int64)
    return (found[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def amount_before(df: DataFrame, group: list[str], position: str, tie: str, amount: str, into: str, rows_per_bin: int = 2000) -> DataFrame:
    """Add `into`: the sum of `amount` over the rows of the same group that come earlier.

    Rows are ordered by `position`, a number from 0 to 1, then by `tie`. A
    group may hold most of all rows, so it is never sorted in one task: rows
    fall into bins by position, the sums of whole bins are added up over the
    short list of bins, and only the order within a bin is worked out row by
    row. `df` is read three times and should be cheap to read.
    """
    bins = max(1, df.count() // rows_per_bin)
    binned = df.withColumn("_bin", F.least(F.floor(F.col(position) * bins), F.lit(bins - 1)).cast("long"))
    sums = binned.groupBy(*group, "_bin").agg(F.sum(amount).alias("_in_bin"))
    earlier = Window.partitionBy(*group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)],
        F.col("_bin").alias("_b"),
        F.coalesce(F.sum("_in_bin").over(earlier), F.lit(0)).alias("_start"),
    )
    same = F.col("_bin") == F.col("_b")
    for i, g in enumerate(group):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    within = Window.partitionBy(*group, "_bin").orderBy(position, tie).rowsBetween(Window.unboundedPreceding, -1)
    return (
        binned.join(starts, same)
        .withColumn(into, F.col("_start") + F.coalesce(F.sum(amount).over(within), F.lit(0)))
        .drop("_bin", "_b", "_start", *[f"_g{i}" for i in range(len(group))])
    )


def share_below(value: Column, cuts: list[float]) -> Column:
    """About the share of rows with a smaller value, from 0 to 1, by straight lines between rising cuts of equal shares."""
    bounds = F.array(*[F.lit(c) for c in cuts])
    at = F.greatest(F.size(F.filter(bounds, lambda c: c <= value)), F.lit(1))
    low, high = F.element_at(bounds, at), F.element_at(bounds, F.least(at + 1, F.lit(len(cuts))))
    within = F.when(high > low, F.greatest((value - low) / (high - low), F.lit(0.0))).otherwise(0.0)
    return (at - 1 + within) / len(cuts)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all documents that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def training_sample(documents: DataFrame, labelled: DataFrame, per_label: int) -> DataFrame:
    """Texts to learn from: up to per_label documents of every label, the same ones each time.

    `labelled` has doc_id and label. The ids are chosen first, from narrow
    rows, so only the chosen texts leave their partition. The result is small
    enough for one machine: per_label rows for each label.
    """
    usable = labelled.where(F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~held_out())
    # Ids are taken in order of their hash. Counts per range of hashes tell which ranges hold
    # the first per_label ids, so that no task has to order all ids of a common label.
    hashed = usable.select("doc_id", "label").distinct().withColumn("_hash", F.xxhash64("doc_id")).withColumn("_range", F.shiftright("_hash", 52))
    before = F.sum("_n").over(Window.partitionBy("label").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    ranges = hashed.groupBy("label", "_range").agg(F.count("*").alias("_n")).withColumn("_before", before)
    needed = F.broadcast(ranges.where(F.coalesce("_before", F.lit(0)) < per_label).select("label", "_range"))
    order = Window.partitionBy("label").orderBy("_hash", "doc_id")
    first = hashed.join(needed, ["label", "_range"]).withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_label)
    chosen = first.select("doc_id", "label")
    texts = documents.select("doc_id", "text").where("text IS NOT NULL")
    return texts.join(F.broadcast(chosen), "doc_id")


def fit(sample: DataFrame, train: Callable[[pa.Array, list], Any]) -> Any:
    """Train a model on a training_sample() in one task and return it; None without any rows.

    `train` gets the texts and labels in order of doc_id, so reruns agree. Only
    the model reaches the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full = [b for b in batches if b.num_rows]
        if full:
            rows = pa.Table.from_batches(full)
            model = train(rows.column("text").combine_chunks(), rows.column("label").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array([cloudpickle.dumps(model)])], names=["model"])

    ordered = sample.repartition(1).sortWithinPartitions("doc_id", "label")
    found = ordered.mapInArrow(run, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else None
