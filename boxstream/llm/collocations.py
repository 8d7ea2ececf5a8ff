"""Phrases whose words stand together far more often than apart, for each language."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boxstream.llm.common import cut_lineage, frequent_keys, may_be_frequent, short_keys
from boxstream.llm.phrase_index import PhraseIndex, Phrases
from boxstream.llm.text_arrays import all_bytes, mix, word_hashes, word_spans

PIECE_ENDS = np.zeros(256, bool)
PIECE_ENDS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
SEPARATORS = PIECE_ENDS.copy()
SEPARATORS[[9, 32]] = True

# Bytes of text that one index covers.
SHARD_BYTES = 1 << 22

# Shares in which the phrases of a language are ranked.
SHARES = 16

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _shards(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes of many texts into shards that end where a text or a piece ends."""
    first = 0
    while first < len(data):
        last = first + SHARD_BYTES
        if last >= len(data):
            last = len(data)
        else:
            text_end = int(offsets[np.searchsorted(offsets, last, "right") - 1])
            piece_ends = np.flatnonzero(PIECE_ENDS[data[first:last]])
            cut = max(text_end, first + int(piece_ends[-1]) + 1 if len(piece_ends) else 0)
            while cut <= first:  # One piece fills the shard: go on to where it ends.
                piece_ends = np.flatnonzero(PIECE_ENDS[data[last : last + SHARD_BYTES]])
                next_text = int(offsets[np.searchsorted(offsets, last)])
                cut = min(next_text, last + int(piece_ends[0]) + 1 if len(piece_ends) else next_text)
            last = cut
        yield first, last
        first = last


class _Shard:
    """The words of one shard: where they stand, a key for each, and which begin a new piece."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, first: int, last: int, lang: np.ndarray, lang_keys: np.ndarray) -> None:
        self.data = data[first:last]
        inner = offsets[(offsets > first) & (offsets < last)] - first
        self.starts, self.lengths, _ = word_spans(self.data, np.unique(np.concatenate([[0], inner, [last - first]])), SEPARATORS)
        text = np.searchsorted(offsets, self.starts + first, "right") - 1
        piece = np.cumsum(PIECE_ENDS[self.data], dtype=np.int32)[self.starts]
        self.begins = np.ones(len(text), bool)
        self.begins[1:] = (piece[1:] != piece[:-1]) | (text[1:] != text[:-1])
        self.lang = lang[text]
        self.keys = mix(word_hashes(self.data, self.starts, self.lengths) ^ lang_keys[self.lang])

    def phrase_keys(self, at: np.ndarray, words: int) -> np.ndarray:
        """A key of every phrase of so many words, by the number of its first word."""
        key = self.keys[at]
        for i in range(1, words):
            key = mix(key) ^ self.keys[at + i]
        return key

    def strings(self, at: np.ndarray) -> pa.Array:
        """The given words in small letters."""
        sizes = self.lengths[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        source = np.repeat(self.starts[at] - ends[:-1], sizes) + np.arange(ends[-1])
        return pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(_LOWER[self.data[source]]))


def _frequent(shard: _Shard, filters: list[Broadcast], longest: int) -> Iterator[tuple[Phrases, np.ndarray]]:
    """Phrases of 1 word, 2 words and so on, with the numbers of their first words.

    A phrase is left out if a shorter phrase in it is rare in the whole corpus.
    """
    common = may_be_frequent(shard.keys, filters[0].value)
    _, number = np.unique(shard.keys[common], return_inverse=True)
    # A gap stands before every piece, in place of every rare word and at the end.
    place = np.arange(len(shard.keys)) + np.cumsum(shard.begins)
    size = int(place[-1]) + 2 if len(place) else 1
    text, word = np.zeros(size, np.int32), np.zeros(size, np.int64)
    text[place[common]] = number + 1
    word[place] = np.arange(len(place))
    index = PhraseIndex(text, longest)
    phrases = index.single_words()
    while True:
        at = word[phrases.at]
        yield phrases, at
        if phrases.words == longest:
            return
        phrases = index.extend(phrases)
        if phrases.words > 2:
            last_part = may_be_frequent(shard.phrase_keys(word[phrases.at] + 1, phrases.words - 1), filters[phrases.words - 2].value)
            phrases = phrases.where(last_part)
        if phrases.words <= len(filters):  # Not yet known for the phrases that are being counted.
            phrases = phrases.where(may_be_frequent(shard.phrase_keys(word[phrases.at], phrases.words), filters[phrases.words - 1].value))


def _scan(read):
    """Apply `read` to every shard of a batch of texts; it yields record batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = all_bytes(batch.column("text"))
            coded = batch.column("lang").dictionary_encode()
            names = coded.dictionary.cast(pa.string())
            keys = np.array([int.from_bytes(hashlib.blake2b(n.encode(), digest_size=8).digest()) for n in names.to_pylist()], np.uint64)
            for first, last in _shards(data, offsets):
                yield from read(_Shard(data, offsets, first, last, coded.indices.to_numpy(), keys), names)

    return run


def _count_words(shard: _Shard, names: pa.Array) -> Iterator[pa.RecordBatch]:
    keys, at, counts = np.unique(shard.keys, return_index=True, return_counts=True)
    yield pa.RecordBatch.from_arrays([names.take(pa.array(shard.lang[at])), short_keys(keys), pa.array(counts)], names=["lang", "key", "n"])


def _count_phrases(filters: list[Broadcast], words: int):
    def read(shard: _Shard, names: pa.Array) -> Iterator[pa.RecordBatch]:
        *_, (phrases, at) = _frequent(shard, filters, words)
        yield pa.RecordBatch.from_arrays([short_keys(shard.phrase_keys(at, words)), pa.array(phrases.counts)], names=["key", "n"])

    return read


def _read_phrases(filters: list[Broadcast], longest: int):
    def read(shard: _Shard, names: pa.Array) -> Iterator[pa.RecordBatch]:
        for phrases, at in _frequent(shard, filters, longest):
            text = pc.binary_join_element_wise(*[shard.strings(at + i) for i in range(phrases.words)], pa.scalar(" ", pa.large_string()))
            words = pa.array(np.full(len(at), phrases.words, np.int32))
            yield pa.RecordBatch.from_arrays([names.take(pa.array(shard.lang[at])), text.cast(pa.string()), words, pa.array(phrases.counts)], names=["lang", "phrase", "words", "n"])

    return read


def count_phrases(documents: DataFrame, longest: int = 3, least: int = 10) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to `longest` words that occur at least `least` times in a language, and the words in each.

    First result: lang, phrase, words and n. Second: lang and n, all words of
    the language. A phrase lies within a piece of text that ends at one of
    .,;:!? or a line break. Words are runs of other characters than spaces and
    tabs, with A to Z as small letters. Documents without a language count as
    `und`; null texts have no words; repeated rows count each time.

    A phrase is frequent only if all phrases in it are. So words are counted
    first, then pairs of frequent words and so on, by hashes, and only phrases
    that may be frequent are read with their text and counted exactly.
    """
    texts = documents.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    words = cut_lineage(texts.mapInArrow(_scan(_count_words), "lang string, key int, n long").groupBy("lang", "key").agg(F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    filters = [frequent_keys(words, least)]
    for size in range(2, longest + 1):
        filters.append(frequent_keys(texts.mapInArrow(_scan(_count_phrases(filters[:], size)), "key int, n long"), least))
    found = texts.mapInArrow(_scan(_read_phrases(filters, longest)), "lang string, phrase string, words int, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least), totals


def _part(first: Column, size: Column) -> Column:
    """`size` words of the phrase, from word number `first`, counted from 1."""
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(documents: DataFrame, longest: int = 3, least: int = 10, within: int = 50, top: int = 2000) -> DataFrame:
    """The phrases of each language that hold together best.

    Candidates are the phrases of 2 to `longest` words that occur `least` times.
    Cut in two anywhere, a phrase of a places whose parts have l and r scores
    floor(1000000 * a * a / (l * r)); its lowest score counts, and of equal ones
    that of the shortest first part. A candidate goes if a longer one contains
    it and has at least `within` per cent of its places.

    Result: lang, rank (from 1, by score, then places, then phrase), phrase, a,
    l, r, n (words of the language) and score, for the first `top` of each
    language. count_phrases() tells what words and phrases are. An empty table
    gives an empty result.
    """
    phrases, totals = count_phrases(documents, longest, least)
    phrases = cut_lineage(phrases)
    candidates = phrases.where("words > 1").withColumnRenamed("n", "a")
    count = phrases.select("lang", "phrase", "n")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(F.lit(1), F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("words")).alias("rest"))
    cuts = cuts.join(count.toDF("lang", "first", "l"), ["lang", "first"]).join(count.toDF("lang", "rest", "r"), ["lang", "rest"])
    # Decimals of 38 digits hold these products; div drops the fraction.
    score = F.expr("(CAST(a AS DECIMAL(15,0)) * CAST(a AS DECIMAL(15,0)) * 1000000BD) div (CAST(l AS DECIMAL(18,0)) * CAST(r AS DECIMAL(18,0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.expr("flatten(transform(sequence(2, words - 1), s -> transform(sequence(1, words - s + 1), i -> struct(i, s))))")
    inside = candidates.where("words > 2").withColumn("part", F.explode(inner)).select("lang", _part(F.col("part.i"), F.col("part.s")).alias("phrase"), "a")
    inside = inside.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = scored.join(inside, ["lang", "phrase"], "left").where(F.coalesce(F.col("longer") * 100 < F.col("a") * within, F.lit(True)))

    order = [F.desc("cut.score"), F.desc("a"), F.col("phrase")]
    # The first of each share of a language's phrases come first, so that no task ranks all of them.
    share = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(share)).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.join(F.broadcast(totals), "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
