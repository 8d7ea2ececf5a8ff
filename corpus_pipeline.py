"""From raw documents to a training mix, in five stages.

Each stage takes (spark, docs, folder) and returns the documents it keeps, with
the columns of `docs`. Its result is written as Parquet and read by the next.
`folder` holds the tables that stages learn from or compare with.

Rows without a doc_id are kept by every filter, since no decision names them. Null
texts count as empty: the first of them stays when exact copies go, and the mix
takes none, as it counts words. The mix decides for all rows of a doc_id, or
without one, together. An empty table gives an empty result. All columns
of the documents come out as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxstream.llm.common import drop_rows, unused_name
from boxstream.llm.decontaminate import benchmark_matches
from boxstream.llm.exact_dedup import exact_groups
from boxstream.llm.mixing import letter_share, mix_sources, word_count
from boxstream.llm.near_dedup import near_duplicates
from boxstream.llm.toxicity import score_toxicity
from boxstream.session import new_work_dir
from boxstream.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity network, trained on the labelled documents, finds toxic."""
    scores = score_toxicity(docs, read_table(spark, folder, "labels"))
    return drop_rows(docs, scores.where("predicted = 1"))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the smallest doc_id.

    Of rows that repeat both doc_id and text one stays.
    """
    groups = exact_groups(docs)
    left = drop_rows(docs, groups.where("NOT kept"))
    repeated = groups.where("kept AND group_size > 1 AND doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    if repeated.isEmpty():
        return left
    once = left.join(repeated.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return drop_rows(left, repeated).unionByName(once)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares at least 80 per cent of its runs of five words."""
    return drop_rows(docs, near_duplicates(docs, percent=80).where("NOT kept"))


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_rows(docs, benchmark_matches(docs, read_table(spark, folder, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the mix of sources takes, with the number of `copies` to train on.

    A column of that name that docs has already stays, and the new one begins with an underscore.
    """
    text = F.col("text")
    taken = mix_sources(docs, word_count(text), letter_share(text)).where("copies > 0")
    copies, taken_id = unused_name(docs, "copies"), unused_name(docs, "taken_id")
    counts = taken.groupBy(F.col("doc_id").alias(taken_id)).agg(F.max("copies").alias(copies))
    return docs.join(counts, F.col("doc_id").eqNullSafe(F.col(taken_id))).drop(taken_id)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact duplicates", remove_exact_copies),
    ("near duplicates", remove_near_copies),
    ("benchmark leaks", remove_benchmark_leaks),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table, each written below the shared work folder and read again."""
    docs, out = read_table(spark, folder, "documents"), new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
