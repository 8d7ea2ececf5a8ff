"""Mix sources to target weights with repeatable weighted sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxstream.llm.common import amount_before, cut_lineage, share_below

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def letter_share(text: Column) -> Column:
    """Share of a text's characters that are letters: a plain quality weight from 0.05 to 1."""
    letters = F.length(F.regexp_replace(text, r"\P{L}+", ""))
    return F.greatest(F.lit(0.05), F.coalesce(F.try_divide(letters, F.length(text)), F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """Target size of every source: one row per source with source_size and target.

    Sources in code point order, null last, take the weights in turn. They
    divide `share` of all sizes by weight; a source's target stops at
    max_repeats times its size and the excess goes to the others by weight.
    Sources fill up in order of size per weight, so the level at which the
    others end is the highest one that any prefix of full sources leaves.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    capped = sizes.withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn)).withColumn(
        "_cap", F.col("source_size") * float(max_repeats)
    )
    fill = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    full_before = F.coalesce(F.sum("_cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("_weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - full_before) / weight_left
    return (
        capped.withColumn("_level", level)
        .withColumn("_level", F.max("_level").over(everything))
        .select("source", "source_size", F.least(F.col("_cap"), F.col("_level") * F.col("_weight")).alias("target"))
    )


def mix_sources(
    documents: DataFrame,
    size: Column,
    quality: Column,
    weights: Sequence[float] = (1, 2, 3),
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes each document: one row per document.

    Result: doc_id, source, size, source_size, target, copies, taken
    (size times copies). Every source takes as many complete passes over its
    documents as fit into its target. The rest of the target is drawn without
    replacement: each document gets an exponential key divided by its quality
    weight, and documents are taken in key order until the target is reached;
    the last one is taken if at least half of it fits. Keys are hashed from
    doc_id and seed, so reruns agree.

    Null sources form one source. A null text has size 0 and takes nothing.
    Repeated rows count each by itself. Other columns of `documents` are
    ignored. An empty table gives an empty result.
    """
    # 53 random bits make a number above 0 and below 1.
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    weight = F.greatest(quality, F.lit(1e-3))
    items = cut_lineage(
        documents.select(
            "doc_id", "source", size.alias("size"), (-F.log(uniform) / weight).alias("key"),
        )
    )
    targets = source_targets(items.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, max_repeats)
    # Percentiles spread the rows evenly, however their keys are distributed.
    cuts = items.agg(F.percentile_approx("key", [i / 100 for i in range(101)], 10_000)).first()[0]
    placed = items.withColumns({"_place": share_below(F.col("key"), cuts or [0.0]), "_order": F.struct("key", "doc_id")})
    ranked = amount_before(placed, ["source"], "_place", "_order", "size", "_before")
    targets = targets.withColumnRenamed("source", "_source")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - F.col("_passes") * F.col("source_size")
    drawn = F.col("_before") + F.col("size") / 2 <= rest
    return (
        ranked.join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_passes", passes)
        .withColumn("copies", F.when(F.col("size") > 0, F.col("_passes") + drawn.cast("int")).otherwise(0).cast("int"))
        .select(
            "doc_id", "source", "size", "source_size", "target", "copies",
            (F.col("size") * F.col("copies")).cast("long").alias("taken"),
        )
    )
