"""Short license notices in texts, also with a few typing errors."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxstream.llm.text_arrays import PUNCTUATION, word_spans


@dataclass(frozen=True)
class Notice:
    """Words that name a license, and how many letters may be wrong."""

    phrase: str
    label: str
    errors: int


# Notices that are also reported by their exact places.
BASE_NOTICES = (
    Notice("gnu general public license", "gpl", 3),
    Notice("apache license", "apache", 1),
    Notice("cc by", "cc-by", 0),
    Notice("mit license", "mit", 1),
)
MORE_NOTICES = (
    Notice("gnu lesser general public license", "lgpl", 3),
    Notice("mozilla public license", "mpl", 2),
    Notice("bsd license", "bsd", 1),
    Notice("creative commons attribution", "cc-by", 3),
    Notice("all rights reserved", "copyright", 2),
)

# Small letters, digits and bytes above 127 stay; all others become spaces.
_FOLD = bytes(32 if PUNCTUATION[b] else b + 32 if 65 <= b <= 90 else b for b in range(256))
_RESULT = "n_words long, notices array<struct<label: string, phrase: string, edits: int, word: long, start: long, end: long>>"


class _Searcher:
    """Finds one notice: with n errors allowed, one of n + 1 parts of the phrase must stand unchanged."""

    def __init__(self, notice: Notice) -> None:
        self.notice = notice
        self.phrase = notice.phrase.encode()
        cuts = np.linspace(0, len(self.phrase), notice.errors + 2).astype(int)
        self.seeds = [(int(a), self.phrase[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
        self.whole = b" " + self.phrase + b" "
        self.near = regex.compile(rb"(?b)(?<= )(?:" + regex.escape(self.phrase) + rb"){e<=%d}(?= )" % notice.errors)

    def find(self, text: bytes) -> list[tuple[int, int, int]]:
        """Start, end and number of errors of every place, in a text of words with one space around each."""
        exact, unsure = {}, set()
        for offset, seed in self.seeds:
            at = text.find(seed)
            while at >= 0:
                start = at - offset
                if start > 0 and text.startswith(self.whole, start - 1):
                    exact[start] = (start, start + len(self.phrase), 0)
                elif self.notice.errors:
                    unsure.add(start)
                at = text.find(seed, at + 1)
        # Places do not overlap, so only the last one that begins before a match ends can meet it.
        starts, found = sorted(exact), exact
        slack = self.notice.errors + 1
        for start in sorted(unsure):
            match = self.near.search(text, max(0, start - slack), start + len(self.phrase) + slack)
            if match:
                at = bisect_left(starts, match.end())
                if not at or found[starts[at - 1]][1] <= match.start():
                    starts.insert(at, match.start())
                    found[match.start()] = (match.start(), match.end(), sum(match.fuzzy_counts))
        return [found[start] for start in starts]


def _scan(notices: Sequence[Notice]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searchers = [_Searcher(n) for n in notices]
        for batch in batches:
            counts, found = [], []
            for value in batch.column("text"):
                raw = (value.as_py() or "").encode()
                words = raw.translate(_FOLD).split()
                text = b" " + b" ".join(words) + b" "
                places = [(s.notice, *place) for s in searchers for place in s.find(text)]
                rows = []
                if places:
                    data = np.frombuffer(raw, np.uint8)
                    starts, lengths, _ = word_spans(data, np.array([0, len(data)]), PUNCTUATION)
                    # Where each word begins in the folded text, and how many characters end before each byte.
                    folded = np.cumsum(lengths + 1) - lengths
                    characters = np.concatenate([[0], np.cumsum(data & 0xC0 != 0x80)])
                    for notice, start, end, edits in places:
                        first, last = np.searchsorted(folded, [start, end - 1], "right") - 1
                        begin, finish = characters[[starts[first], starts[last] + lengths[last]]]
                        rows.append({"label": notice.label, "phrase": notice.phrase, "edits": edits, "word": int(first), "start": int(begin), "end": int(finish)})
                counts.append(len(words))
                found.append(rows)
            kind = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.string()), ("edits", pa.int32()), ("word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, kind)], names=["doc_id", "n_words", "notices"])

    return run


def scan_licenses(documents: DataFrame, notices: Sequence[Notice] = BASE_NOTICES + MORE_NOTICES) -> DataFrame:
    """License notices of every document: doc_id, n_words and notices.

    Words are runs of letters, digits and non-ASCII characters, with A to Z as
    small letters. Each notice found has its label and phrase, the number of
    wrong letters (edits), the number of its first word and its span in the
    text, in characters. A notice is found wherever its words stand in
    a row with no more errors than it allows. Null texts count as empty and
    have no words and no notices; repeated rows each get their result; other
    columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(_scan(notices), f"doc_id {kind}, {_RESULT}")


def license_labels(documents: DataFrame) -> DataFrame:
    """A summary of scan_licenses() per document.

    Result: doc_id, n_words; n_base, first_word and last_word of the places
    where a base notice stands without errors; base_labels of those and labels
    of all notices, sorted and joined by commas; score, the share of right
    letters in the best notice (0 without any).
    """
    phrases = [n.phrase for n in BASE_NOTICES]
    scanned = scan_licenses(documents).withColumn("base", F.filter("notices", lambda n: (n["edits"] == 0) & n["phrase"].isin(phrases)))
    right = F.transform("notices", lambda n: 1 - n["edits"] / F.length(n["phrase"]))
    names = lambda column: F.array_join(F.array_sort(F.array_distinct(f"{column}.label")), ",")
    return scanned.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.word").alias("first_word"), F.array_max("base.word").alias("last_word"),
        names("base").alias("base_labels"), names("notices").alias("labels"),
        F.coalesce(F.array_max(right), F.lit(0.0)).alias("score"),
    )
