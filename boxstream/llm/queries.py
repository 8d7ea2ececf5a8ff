"""The operators over whole tables: each job takes a SparkSession and the folder that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxstream.llm.collocations import collocations
from boxstream.llm.decontaminate import benchmark_matches
from boxstream.llm.exact_dedup import exact_groups
from boxstream.llm.language_id import identify_languages
from boxstream.llm.license_scan import license_labels
from boxstream.llm.mixing import letter_share, mix_sources, word_count
from boxstream.llm.near_dedup import near_duplicates
from boxstream.llm.nearest import build_index, search_index
from boxstream.llm.quality_sampling import resample_by_quality
from boxstream.llm.toxicity import score_toxicity
from boxstream.llm.whitening import whitened_components
from boxstream.sources.tables import read_table


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes of each document."""
    text = F.col("text")
    return mix_sources(read_table(spark, folder, "documents"), word_count(text), letter_share(text))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group of equal texts: the one with the largest doc_id."""
    return exact_groups(read_table(spark, folder, "documents"), keep="largest")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, also re-parameterised ones."""
    return benchmark_matches(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their runs of five words."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    return identify_languages(read_table(spark, folder, "documents"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return license_labels(read_table(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels that are not held out."""
    return score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The better half of all documents, drawn by importance resampling."""
    return resample_by_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.where("vec_id % 20 = 0").select(F.col("vec_id").alias("query_id"), "embedding")
    return search_index(build_index(vectors), queries)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their eight directions of largest variance."""
    return whitened_components(read_table(spark, folder, "embeddings"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of two or three words that hold together best in each language."""
    return collocations(read_table(spark, folder, "documents"))
