"""Sample documents by how much more likely they are under good text than under all text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxstream.llm.common import amount_before, cut_lineage, held_out, share_below, training_sample
from boxstream.llm.text_arrays import PUNCTUATION, WHITE_SPACE, run_hashes, text_groups, word_hashes, word_spans

BUCKETS = 10_000
SYMBOLS = PUNCTUATION & ~WHITE_SPACE


def _features(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """For each text its number and the buckets of its words, runs of symbols, and pairs of these."""
    for first, last, data, offsets in text_groups(column):
        words = word_spans(data, offsets, PUNCTUATION)
        symbols = word_spans(data, offsets, ~SYMBOLS)
        starts, lengths = (np.concatenate([a, b]) for a, b in zip(words[:2], symbols[:2]))
        order = np.argsort(starts, kind="stable")
        starts, lengths = starts[order], lengths[order]
        hashes, before = word_hashes(data, starts, lengths), np.searchsorted(starts, offsets)
        single = (hashes % np.uint64(BUCKETS)).astype(np.int64)
        double = (run_hashes(hashes, 2) % np.uint64(BUCKETS)).astype(np.int64)
        for i in range(last - first):
            a, b = before[i], before[i + 1]
            yield first + i, np.concatenate([single[a:b], double[a : max(a, b - 1)]])


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, found in _features(batch.column("text")):
            total += np.bincount(found, minlength=BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])


def _model(texts: DataFrame) -> np.ndarray:
    """The log probability of every bucket. Tasks add up their own texts; the result has BUCKETS rows."""
    rows = texts.select("text").mapInArrow(_counts, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    counts = np.ones(BUCKETS)
    for bucket, n in rows:
        counts[bucket] += n
    return np.log(counts / counts.sum())


def resample_by_quality(documents: DataFrame, labels: DataFrame, share: float = 0.5, per_label: int = 20_000, strength: float = 100.0, seed: int = 9) -> DataFrame:
    """Importance resampling: one row per document.

    Result: doc_id, held_out, n_features, log_ratio, key, rank (from 0) and
    selected. Two models give the probability of a hashed word, symbol run or
    pair of these: one of all documents, one of good documents (up to per_label
    that `labels` gives quality 1 and that are not held out). log_ratio is the
    mean over a document's features, times `strength`, so that length does not
    decide. With a Gumbel number added, the highest keys form a sample without
    replacement in proportion to the ratio; `share` of all documents is selected.

    A text without features has ratio 0. Without good documents all ratios are 0
    and the sample is uniform. Repeated rows count each by itself and other
    columns are ignored.
    """
    texts = documents.select("doc_id", "text")
    good = training_sample(documents, labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("label = 1"), per_label)
    difference = _model(good) - _model(texts)
    if good.isEmpty():
        difference[:] = 0
    kind = texts.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ratios = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for row, found in _features(batch.column("text")):
                if len(found):
                    sizes[row], ratios[row] = len(found), strength * difference[found].mean()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(ratios)], names=["doc_id", "n_features", "log_ratio"])

    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    scored = texts.mapInArrow(score, f"doc_id {kind}, n_features long, log_ratio double")
    keyed = cut_lineage(scored.withColumn("key", F.col("log_ratio") - F.log(-F.log(uniform))))
    # The highest keys come first. Percentiles spread the rows evenly, however their keys are distributed.
    falling = keyed.withColumn("_falling", -F.col("key"))
    cuts, n = falling.agg(F.percentile_approx("_falling", [i / 100 for i in range(101)], 10_000), F.count("*")).first()
    placed = falling.withColumns({"_place": share_below(F.col("_falling"), cuts or [0.0]), "_order": F.struct("_falling", "doc_id"), "_one": F.lit(1)})
    ranked = amount_before(placed, [], "_place", "_order", "_one", "rank")
    return ranked.select("doc_id", held_out().alias("held_out"), "n_features", "log_ratio", "key", "rank", (F.col("rank") < round(share * n)).alias("selected"))
