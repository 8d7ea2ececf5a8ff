"""Near duplicates: documents whose sets of word runs are alike."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxstream.llm.common import NARROW_ROWS, cut_lineage, frequent_keys, may_be_frequent, rows_that_may_match, short_keys
from boxstream.llm.components import connected_components
from boxstream.llm.set_sketch import REGISTERS, joint_similarity, sketch_sets
from boxstream.llm.text_arrays import WHITE_SPACE, mix, run_hashes, text_groups, word_hashes, word_spans

BAND = 5
# Rows with the registers of a set that one task reads: a few MB.
SKETCH_ROWS = 10_000


def _shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each row that has words: its number, its word hashes and the sorted distinct hashes of its word runs."""
    for first, last, data, offsets in text_groups(column):
        starts, lengths, before = word_spans(data, offsets, WHITE_SPACE)
        words = word_hashes(data, starts, lengths)
        runs = run_hashes(words, width)
        for i in range(last - first):
            own = words[before[i] : before[i + 1]]
            if len(own):
                # A text with fewer words is one run of all its words.
                shingles = np.unique(runs[before[i] : before[i + 1] - width + 1]) if len(own) >= width else run_hashes(own, len(own))
                yield first + i, own, shingles


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            sizes, keys, registers = np.zeros(n, np.int64), [None] * n, [None] * n
            waiting: list[tuple[int, np.ndarray]] = []

            def finish() -> None:
                if waiting:
                    rows, sets = zip(*waiting)
                    ends = np.cumsum([len(s) for s in sets])
                    made = sketch_sets(np.concatenate(sets), np.concatenate([[0], ends[:-1]]))
                    for row, values in zip(rows, made):
                        registers[row] = values.tobytes()
                    waiting.clear()

            held = 0
            for row, words, shingles in _shingle_sets(batch.column("text"), width):
                sizes[row] = len(shingles)
                place = np.arange(1, len(words) + 1, dtype=np.uint64)
                whole = [np.add.reduce(mix(words ^ mix(place + np.uint64(salt)))) for salt in (0, 1 << 40)]
                keys[row] = np.array(whole, np.uint64).tobytes()
                waiting.append((row, shingles))
                held += len(shingles)
                if held > 1 << 18:
                    finish()
                    held = 0
            finish()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), pa.array(keys, pa.binary()), pa.array(registers, pa.binary())],
                names=["doc_id", "n_shingles", "words_key", "registers"],
            )

    return run


def _full_sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, sets, held = [], [], 0
            for row, _, shingles in _shingle_sets(batch.column("text"), width):
                rows.append(row)
                sets.append(shingles.view(np.int64))
                held += len(shingles)
                if held > 1 << 19:
                    yield _set_rows(batch.column("doc_id"), rows, sets)
                    rows, sets, held = [], [], 0
            yield _set_rows(batch.column("doc_id"), rows, sets)

    return run


def _set_rows(ids: pa.Array, rows: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
    ends = np.cumsum([0, *map(len, sets)]).astype(np.int32)
    values = pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int64), *sets]))
    return pa.RecordBatch.from_arrays([ids.take(pa.array(rows, pa.int64())).cast(pa.int64()), values], names=["id", "shingles"])


def _likely(threshold: float):
    """Keep pairs whose estimate is not more than four standard errors below the threshold."""
    least = threshold - 4 * np.sqrt(threshold * (1 - threshold) / REGISTERS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int16).reshape(-1, REGISTERS) for c in ("left", "right"))
                sizes = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("n_left", "n_right")]
                batch = batch.filter(pa.array(joint_similarity(left, right, *sizes) >= least))
            yield batch.select(["a", "b"])

    return run


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many sets have each shingle."""
    for batch in batches:
        keys, counts = np.unique(batch.column("shingles").flatten().to_numpy().view(np.uint64), return_counts=True)
        yield pa.RecordBatch.from_arrays([short_keys(keys), pa.array(counts)], names=["key", "n"])


def _count_common(common: Broadcast):
    """The size of each set and how many of its shingles pass the filter."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("shingles")).to_numpy()
            passed = may_be_frequent(batch.column("shingles").flatten().to_numpy().view(np.uint64), common.value)
            before = np.concatenate([[0], np.cumsum(passed)])[np.concatenate([[0], np.cumsum(sizes)])]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes.astype(np.int64)), pa.array(np.diff(before))], names=["id", "n", "common"])

    return run


def _able_to_link(rows: DataFrame, sets: DataFrame, percent: int, rounds: int = 2) -> DataFrame:
    """Documents that may have links to other components of their buckets.

    `rows` has bucket, id, part (its component), centre and main (the component
    of the centre). Buckets within one component are done. So is a document if
    too few of its shingles occur in any other document left, and each one that
    goes may settle more.

    Result: the rows left, with n (the size of the document's set), near (its
    shingles that the centre has too) and far (its others that occur elsewhere).
    """
    for _ in range(rounds):
        split = rows.groupBy("bucket").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p != q")
        pool = cut_lineage(rows.join(split, "bucket", "left_semi").select("bucket", "id", "part", "centre", "main"), NARROW_ROWS)
        # The centres stay, so that every shingle shared with one counts as common.
        ids = pool.select("id").union(pool.select("centre"))
        sets = cut_lineage(rows_that_may_match(sets, F.col("id"), ids))
        common = frequent_keys(sets.select("shingles").mapInArrow(_count_shingles, "key int, n long"), 2)
        reach = sets.mapInArrow(_count_common(common), "id long, n long, common long")
        rows = cut_lineage(pool.join(reach.where(F.col("common") * 100 >= F.col("n") * percent), "id"), NARROW_ROWS)
        common.unpersist()
    sets = cut_lineage(rows_that_may_match(sets, F.col("id"), rows.select("id").union(rows.select("centre"))))
    spokes = rows.select("centre", "id").distinct().join(sets.toDF("centre", "left"), "centre").join(sets.toDF("id", "right"), "id")
    near = spokes.select("centre", "id", F.size(F.array_intersect("left", "right")).alias("near"))
    return cut_lineage(rows.join(near, ["centre", "id"]).withColumn("far", F.col("common") - F.col("near")), NARROW_ROWS)


def _pairs_across(rows: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that may share enough, given the result of _able_to_link()."""
    rows = rows.join(rows.groupBy("id").agg(F.collect_set("bucket").alias("buckets")), "id").select("bucket", "id", "part", "main", "n", "near", "far", "buckets")
    # One of the two always lies outside the centre's component; if both do, the smaller id comes first.
    outside = rows.where("part != main").toDF("bucket", *[f"{c}_a" for c in rows.columns[1:]])
    most = F.least("near_a", "near") + F.least("far_a", "far")
    pairs = outside.join(rows, "bucket").where(
        (F.col("part_a") != F.col("part")) & ((F.col("part") == F.col("main")) | (F.col("id_a") < F.col("id")))
        & (most * 100 >= (F.col("n_a") + F.col("n") - most) * percent)
        # A pair that shares several buckets is compared in the first of them only.
        & (F.array_min(F.array_intersect("buckets_a", "buckets")) == F.col("bucket"))
    )
    return pairs.select(F.col("id_a").alias("a"), F.col("id").alias("b"))


def near_duplicates(documents: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """Groups of near duplicates: one row per document.

    Result: doc_id, n_shingles, component_id, kept. Words are runs of
    characters other than white space, with A to Z as small letters. A
    document's set holds its distinct runs of `width` words; a text with fewer
    words is one run; a text without words has an empty set and is linked with
    nothing. Documents are linked when their sets share at least `percent` per
    cent of their union. component_id is the smallest doc_id that can be reached
    over links and `kept` marks it.

    Documents with equal words are one node. Of the others, SetSketch registers
    are cut into bands, and documents that agree in a band form a bucket:

    1. In every bucket, each document is compared with a central one only, the
       one that meets most others over all bands. The sketches' joint estimate
       drops clear misses and full sets confirm the links.
    2. Buckets that are then still in several components are compared across
       components. What a pair can share is bounded by the runs that each has in
       common with the central document and by its other runs that occur
       elsewhere. This rules out nearly all pairs by a comparison of counts.

    Two linked documents share no band with a chance of about 1 in 20,000 at
    80 per cent and of 1 in 2 million at 85.

    A doc_id names one document; rows that repeat it belong together. Rows
    without a doc_id are linked with nothing and kept, with a null component_id.
    Ids are whole numbers. Other columns are ignored. An empty table gives an
    empty result.
    """
    texts = documents.select("doc_id", "text")
    sketches = cut_lineage(
        texts.mapInArrow(_sketches(width), f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_shingles long, words_key binary, registers binary")
    )
    named = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    nodes = named.groupBy("words_key").agg(
        F.min("doc_id").alias("id"), F.max("n_shingles").alias("n"), F.max("registers").alias("registers")
    )
    nodes = cut_lineage(nodes, SKETCH_ROWS)

    bands = F.transform(F.sequence(F.lit(0), F.lit(REGISTERS // BAND - 1)), lambda i: F.xxhash64(i, F.substring("registers", i * BAND * 2 + 1, F.lit(BAND * 2))))
    banded = nodes.select("id", F.explode(bands).alias("bucket"))
    crowded = banded.groupBy("bucket").agg(F.count("*").alias("n_bucket")).where("n_bucket > 1")
    members = cut_lineage(banded.join(crowded, "bucket"), NARROW_ROWS)

    sets = rows_that_may_match(texts.where("doc_id IS NOT NULL"), F.col("doc_id"), members.select("id"))
    sets = cut_lineage(sets.mapInArrow(_full_sets(width), "id long, shingles array<long>"))
    sketch = nodes.select("id", "n", "registers")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Pairs (a, b) that are links."""
        sketched = pairs.join(sketch.toDF("a", "n_left", "left"), "a").join(sketch.toDF("b", "n_right", "right"), "b")
        likely = sketched.select("a", "b", "n_left", "n_right", "left", "right").mapInArrow(_likely(percent / 100), "a long, b long")
        full = likely.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b")
        both = F.size(F.array_intersect("left", "right"))
        return full.where(both * 100 >= (F.size("left") + F.size("right") - both) * percent).select("a", "b")

    meets = members.groupBy("id").agg(F.sum("n_bucket").alias("meets"))
    placed = members.join(meets, "id")
    central = placed.groupBy("bucket").agg(F.max(F.struct("meets", (-F.col("id")).alias("id"))).alias("best"))
    centres = cut_lineage(central.select("bucket", (-F.col("best.id")).alias("centre")), NARROW_ROWS)
    spokes = members.join(centres, "bucket").select(F.col("centre").alias("a"), F.col("id").alias("b"))
    links = cut_lineage(confirmed(spokes.where("a != b").distinct()), NARROW_ROWS)

    parts = connected_components(links)
    labelled = members.join(parts, members["id"] == parts["node"], "left").select("bucket", "id", F.coalesce("component", "id").alias("part"))
    main = centres.join(parts, centres["centre"] == parts["node"], "left").select("bucket", "centre", F.coalesce("component", "centre").alias("main"))
    able = _able_to_link(cut_lineage(labelled.join(main, "bucket"), NARROW_ROWS), sets, percent)
    rest = cut_lineage(confirmed(_pairs_across(able, percent)), NARROW_ROWS)
    if not rest.isEmpty():
        parts = connected_components(links.union(rest))

    grouped = nodes.join(parts, nodes["id"] == parts["node"], "left").select("words_key", F.coalesce("component", "id").alias("component_id"))
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    component = F.when(F.col("doc_id").isNotNull(), own)
    return sketches.join(grouped, "words_key", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )
