"""Language identification from averaged embeddings of hashed byte runs."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxstream.llm.common import fit, held_out, training_sample
from boxstream.llm.text_arrays import BYTE_CODES, PUNCTUATION, text_groups

UNKNOWN = "und"
BUCKETS = 1 << 16
SIZES = (2, 3, 4)


@dataclass
class LanguageModel:
    """Scores of every bucket for every language, ready to be averaged over a text."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    accept_from: float = 0.0


def _subwords(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each run length: the length and the bucket of the run that starts at each byte.

    Everything but letters, digits and non-ASCII bytes counts as a space.
    """
    codes = np.where(PUNCTUATION, BYTE_CODES[32], BYTE_CODES)[data]
    for size in SIZES:
        n = len(codes) - size + 1
        if n > 0:
            total = np.full(n, size, np.uint64)
            for i in range(size):
                total = (total + codes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
            yield size, (total >> np.uint64(48)).astype(np.int64)


def train(texts: pa.Array, labels: list[str], dimensions: int = 16, epochs: int = 4, accuracy: float = 0.99) -> LanguageModel:
    """Fit embeddings and a linear softmax by stochastic gradient descent.

    Every fifth text is left out of the descent. On those, a temperature makes
    the scores fit how often they are right, and accept_from becomes the lowest
    score from which on at least `accuracy` of the predictions are right.
    """
    languages = sorted(set(labels))
    bags, truth = [], np.array([languages.index(x) for x in labels], np.int64)
    for first, last, data, offsets in text_groups(texts):
        runs = list(_subwords(data))
        for i in range(last - first):
            own = np.concatenate([np.zeros(0, np.int64), *[ids[offsets[i] : max(offsets[i], offsets[i + 1] - size + 1)] for size, ids in runs]])
            ids, counts = np.unique(own, return_counts=True)
            bags.append((ids, (counts / max(1, len(own))).astype(np.float32)))
    rng = np.random.default_rng(3)
    inner = rng.uniform(-0.5, 0.5, (BUCKETS, dimensions)).astype(np.float32) / dimensions
    outer, bias = np.zeros((dimensions, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    checked = np.arange(len(bags)) % 5 == 4
    learned = np.flatnonzero(~checked)
    steps, done = epochs * len(learned), 0
    for _ in range(epochs):
        for i in rng.permutation(learned):
            ids, shares = bags[i]
            rate = 1 - done / steps
            done += 1
            mean = shares @ inner[ids]
            scores = mean @ outer + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[truth[i]] -= 1
            back = outer @ error
            outer -= 2 * rate * np.outer(mean, error)
            bias -= 0.05 * rate * error
            # A run's share of a text is tiny, so its step is scaled up.
            inner[ids] -= 40 * rate * np.outer(shares, back)
    table = inner @ outer
    scores = np.array([shares @ table[ids] + bias for ids, shares in bags]).reshape(len(bags), -1)
    check = np.flatnonzero(checked) if checked.any() else np.arange(len(bags))

    def chances(sharpness: float) -> np.ndarray:
        e = np.exp(sharpness * (scores[check] - scores[check].max(1, keepdims=True)))
        return e / e.sum(1, keepdims=True)

    sharpness = min(np.geomspace(0.1, 20, 40), key=lambda s: -np.log(chances(s)[np.arange(len(check)), truth[check]] + 1e-9).mean())
    best = chances(sharpness)
    order = np.argsort(-best.max(1))
    right = np.cumsum((best.argmax(1) == truth[check])[order]) / np.arange(1, len(check) + 1)
    good = np.flatnonzero(right >= accuracy)
    accept = float(best.max(1)[order][good[-1]]) if len(good) else 1.0
    return LanguageModel(languages, (table * sharpness).astype(np.float32), bias * np.float32(sharpness), accept)


def _has_letter(data: np.ndarray) -> bool:
    small = data | 32
    return bool(((small >= 97) & (small <= 122) & (data < 128)).any()) or any(c.isalpha() for c in data[data > 127].tobytes().decode("utf-8", "ignore"))


def _predict(model: LanguageModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [UNKNOWN] * batch.num_rows, np.zeros(batch.num_rows)
            for first, last, data, offsets in text_groups(batch.column("text")):
                total, runs = np.zeros((last - first, len(model.languages))), np.zeros(last - first)
                for size, ids in _subwords(data):
                    sums = model.scores[ids]
                    for i in range(last - first):
                        a, b = offsets[i], offsets[i + 1] - size + 1
                        if b > a:
                            total[i] += sums[a:b].sum(0)
                            runs[i] += b - a
                logits = total / np.maximum(runs, 1)[:, None] + model.bias
                chances = np.exp(logits - logits.max(1, keepdims=True))
                chances /= chances.sum(1, keepdims=True)
                for i, best in enumerate(chances.argmax(1)):
                    if _has_letter(data[offsets[i] : offsets[i + 1]]):
                        names[first + i], scores[first + i] = model.languages[best], chances[i, best]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names), pa.array(scores), pa.array(scores >= model.accept_from)],
                names=["doc_id", "lang_pred", "score", "accepted"],
            )

    return run


def identify_languages(documents: DataFrame, per_language: int = 1000) -> DataFrame:
    """The language of every document: one row per document.

    Result: doc_id, held_out, lang_pred, score (0 to 1) and accepted, which is
    false where the score is too low to be trusted. The model learns from the
    text of up to per_language documents of each value of `lang` that are not
    held out, and predicts from whole texts alone. A text that is null or has
    no letter gets 'und' and score 0, as does every text if there is nothing to
    learn from. Repeated rows get equal results; other columns are ignored.
    """
    model = fit(training_sample(documents, documents.select("doc_id", F.col("lang").alias("label")), per_language), train)
    kind = documents.schema["doc_id"].dataType.simpleString()
    if model is None:
        return documents.select("doc_id", held_out().alias("held_out"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    predicted = documents.select("doc_id", "text").mapInArrow(_predict(model), f"doc_id {kind}, lang_pred string, score double, accepted boolean")
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")
