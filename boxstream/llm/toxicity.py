"""Toxicity scores for whole texts from a recurrent network over windows of words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boxstream.llm.common import fit, held_out, training_sample
from boxstream.llm.text_arrays import BYTE_CODES, PUNCTUATION, all_bytes, run_hashes, text_groups, word_hashes, word_spans
from boxstream.llm.toxicity_network import CHAR_RUNS, CHAR_SLOTS, STRIDE, WINDOW, WORD_SLOTS, Network, Vocabulary, sigmoid, sums_by


def vocabulary_of(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, hashes: np.ndarray) -> tuple[Vocabulary, np.ndarray]:
    """The distinct words of a group of texts, and the number of each word in their list."""
    distinct, first, numbers = np.unique(hashes, return_index=True, return_inverse=True)
    starts, lengths = starts[first], lengths[first]
    # All words in a row, each with a mark before and after it.
    padded = lengths + 2
    begins = np.cumsum(padded) - padded
    codes = np.full(int(padded.sum()), BYTE_CODES[32])
    place = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    codes[np.repeat(begins + 1, lengths) + place] = BYTE_CODES[data[np.repeat(starts, lengths) + place]]
    slots, owners = [], []
    for size in CHAR_RUNS:
        counts = np.maximum(padded - size + 1, 0)
        at = np.repeat(begins, counts) + np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
        runs = run_hashes(codes, size)
        slots.append((runs[at] % np.uint64(CHAR_SLOTS)).astype(np.int64) if len(at) else np.zeros(0, np.int64))
        owners.append(np.repeat(np.arange(len(distinct)), counts))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    counts = np.bincount(owner, minlength=len(distinct))
    words = (distinct % np.uint64(WORD_SLOTS)).astype(np.int64)
    return Vocabulary(words, np.concatenate(slots)[order], np.cumsum(counts) - counts, counts), numbers


def windows_of(before: np.ndarray, numbers: np.ndarray, nothing: int) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping windows over every text, and the text each belongs to.

    `before` has the number of words before each text. Windows are WINDOW words
    long and begin every STRIDE words; places after a text's end hold `nothing`.
    Every text has at least one window.
    """
    sizes = np.diff(before)
    counts = np.maximum(1, -(-(sizes - (WINDOW - STRIDE)) // STRIDE))
    owner = np.repeat(np.arange(len(sizes)), counts)
    step = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (before[:-1][owner] + step * STRIDE)[:, None] + np.arange(WINDOW)
    windows = np.full(at.shape, nothing)
    inside = at < before[1:][owner][:, None]
    windows[inside] = numbers[at[inside]]
    return windows, owner


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    starts, lengths, before = word_spans(data, offsets, PUNCTUATION)
    vocabulary, numbers = vocabulary_of(data, starts, lengths, word_hashes(data, starts, lengths))
    return vocabulary, *windows_of(before, numbers, len(vocabulary.words))


def _highest(scores: np.ndarray, owner: np.ndarray) -> np.ndarray:
    return np.maximum.reduceat(scores, np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]))


def _all_scores(network: Network, vocabulary: Vocabulary, windows: np.ndarray) -> np.ndarray:
    gates = network.gates(network.inputs(vocabulary))
    return np.concatenate([network.score(gates, windows[i : i + 2048]) for i in range(0, len(windows), 2048)])


def score_texts(network: Network, column: pa.Array) -> np.ndarray:
    """For every text the score of its most toxic window, before the logistic function."""
    out = np.zeros(len(column), np.float32)
    for first, last, data, offsets in text_groups(column):
        vocabulary, windows, owner = _windows(data, offsets)
        scores = _all_scores(network, vocabulary, windows)
        out[first:last] = _highest(scores, owner)
    return out


def train(texts: pa.Array, labels: list[int], rounds: int = 6, steps: int = 50, batch: int = 256, min_texts: int = 3) -> Network | None:
    """Fit a network to labels of whole texts.

    A toxic text is mostly harmless, so its windows have no label of their own.
    In the first round all of them count as toxic. Later rounds learn from those
    that the network itself finds toxic, at least one per text, and from
    harmless texts' windows, the most suspicious ones above all. Every fifth text
    takes no part; on those the bias is set so that a score of 0.5 makes the
    fewest mistakes, where a harmless text called toxic counts ten times. Without texts of both labels there is no network.
    """
    labels = np.array(labels)
    if len(set(labels)) < 2:
        return None
    data, offsets = all_bytes(texts)
    vocabulary, windows, owner = _windows(data, offsets)
    toxic = labels[owner] == 1
    network, rng = Network(), np.random.default_rng(11)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.weights.items()}
    squares = [np.full(len(t), 1e-8, np.float32) for t in (network.word_table, network.char_table)]
    checked = np.arange(len(labels)) % 5 == 4
    learned = ~checked[owner]
    done = 0

    # A word or letter run of fewer than min_texts texts could only be learned by heart.
    places = len(vocabulary.words) + 1
    texts_with = np.bincount(np.unique((owner[:, None] * places + windows).ravel()) % places, minlength=places)[:-1]
    common_words = np.bincount(vocabulary.words, texts_with, WORD_SLOTS) >= min_texts
    common_runs = np.bincount(vocabulary.runs, np.repeat(texts_with, vocabulary.run_counts), CHAR_SLOTS) >= min_texts

    for turn in range(rounds):
        if turn == 0:
            bad, good = np.flatnonzero(toxic & learned), np.flatnonzero(~toxic & learned)
            hard = good
        else:
            scores = _all_scores(network, vocabulary, windows)
            best = np.repeat(_highest(scores, owner), np.bincount(owner))
            bad = np.flatnonzero(toxic & learned & ((scores == best) | (scores > 1)))
            hard = good[np.argsort(-scores[good])[: max(batch, len(good) // 20)]]
        for _ in range(steps):
            done += 1
            picked = np.concatenate([rng.choice(bad, batch // 2), rng.choice(good, batch // 4), rng.choice(hard, batch // 4)])
            truth = np.repeat([1.0, 0.0], [batch // 2, batch // 4 * 2])
            # Only the words of this batch take part.
            used, local = np.unique(windows[picked], return_inverse=True)
            used = used[used < len(vocabulary.words)]
            counts = vocabulary.run_counts[used]
            at = np.repeat(vocabulary.run_starts[used], counts) + np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
            part = Vocabulary(vocabulary.words[used], vocabulary.runs[at], np.cumsum(counts) - counts, counts)
            grads, on_inputs = network.gradients(network.inputs(part), local.reshape(batch, -1), truth)
            for name, grad in grads.items():
                m, v = moments[name]
                m += 0.1 * (grad - m)
                v += 0.01 * (grad * grad - v)
                fixed = (m / (1 - 0.9**done)) / (np.sqrt(v / (1 - 0.99**done)) + 1e-8)
                network.weights[name] -= 0.01 * fixed
            half = on_inputs.shape[1] // 2
            by_run = np.repeat(on_inputs[:-1, half:] / np.maximum(counts, 1)[:, None], counts, axis=0)
            for table, square, slots, grad, common in (
                (network.word_table, squares[0], part.words, on_inputs[:-1, :half], common_words),
                (network.char_table, squares[1], part.runs, by_run, common_runs),
            ):
                touched, total = sums_by(slots, grad)
                touched, total = touched[common[touched]], total[common[touched]]
                square[touched] += (total**2).mean(1)
                table[touched] -= 0.05 * total / np.sqrt(square[touched])[:, None]
    top = _highest(_all_scores(network, vocabulary, windows), owner)
    held, truth = (checked, labels[checked]) if len(set(labels[checked])) == 2 else (checked | True, labels)
    levels = np.sort(top[held])
    cuts = (levels[1:] + levels[:-1]) / 2
    mistakes = np.array([(top[held][truth == 1] <= c).mean() + 10 * (top[held][truth == 0] > c).mean() for c in cuts])
    network.weights["out_bias"] -= np.float32(np.median(cuts[mistakes <= mistakes.min() + 1e-9]))
    return network


def score_toxicity(documents: DataFrame, labels: DataFrame, per_label: int = 1500) -> DataFrame:
    """A toxicity score for every document: one row per document.

    Result: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on). The
    score is that of the text's most toxic window, over overlapping windows of
    the whole text. The network learns from up to per_label toxic and as many
    other documents of `labels` (doc_id, toxic) that are not held out, and sees
    nothing but their text. Null texts, texts without words and, if either label
    is missing, all texts get score 0. Repeated rows get equal results; other
    columns are ignored.
    """
    labelled = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where("label IN (0, 1)")
    network = fit(training_sample(documents, labelled, per_label), train)
    kind = documents.schema["doc_id"].dataType.simpleString()
    if network is None:
        return documents.select("doc_id", held_out().alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = sigmoid(score_texts(network, batch.column("text")).astype(np.float64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    scored = documents.select("doc_id", F.when(F.col("text").rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"), F.col("text")).alias("text"))
    found = scored.where("text IS NOT NULL").mapInArrow(run, f"doc_id {kind}, score double")
    empty = scored.where("text IS NULL").select("doc_id", F.lit(0.0).alias("score"))
    return found.union(empty).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
