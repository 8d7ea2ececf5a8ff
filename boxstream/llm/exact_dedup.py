"""Exact duplicates: equal texts, found by hash and confirmed byte by byte."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxstream.llm.common import cut_lineage, rows_that_may_match


def exact_groups(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """Which document stays of every group of equal texts: one row per document.

    Result: doc_id, keep_id (the doc_id that stays), group_size, kept,
    text_sha256. `keep` is 'smallest' or 'largest', by doc_id. A null text
    counts as empty.

    Texts are grouped by a 128-bit hash over narrow rows. Only texts whose
    hash repeats are read again and grouped by their bytes, so a hash that two
    texts share does not merge them. Copies collapse within each task before
    they are shuffled, so a text with very many copies is no hot key.

    Rows that repeat both doc_id and text are each kept if their id stays. Rows
    without a doc_id never displace others; if no row of a group has one, all
    of them are kept. An empty table gives an empty result.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]("doc_id")
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("hash", F.unhex(F.md5("text")))
    digests = cut_lineage(texts.select("doc_id", "hash", F.unhex(F.sha2("text", 256)).alias("sha")))
    repeated = digests.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    suspects = rows_that_may_match(texts, F.col("hash"), repeated)
    groups = (
        suspects.groupBy("hash", "text")
        .agg(chosen.alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("hash", F.unhex(F.sha2("text", 256)).alias("sha"), "keep_id", "group_size")
    )
    found = digests.join(groups, ["hash", "sha"], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"),
    )
