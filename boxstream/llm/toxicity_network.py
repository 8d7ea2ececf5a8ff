"""A small bidirectional gated recurrent network with attention pooling, in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

WORD_SLOTS, CHAR_SLOTS = 1 << 14, 1 << 15
INPUT, HIDDEN = 12, 8
# Half a window, so that a phrase of up to 17 words lies whole in some window.
WINDOW, STRIDE = 32, 16
CHAR_RUNS = (3, 4, 5)


def sums_by(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys, and for each the sum of its rows."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(rows[order], starts) if len(keys) else rows


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Vocabulary:
    """Distinct words: a slot for each and the slots of the letter runs it holds."""

    words: np.ndarray
    runs: np.ndarray
    run_starts: np.ndarray
    run_counts: np.ndarray


class Network:
    """Scores windows of words.

    A word's input joins an embedding of the word and the mean embedding of its
    letter runs. Two gated recurrent layers read the window forwards and
    backwards; attention weighs their states and a logistic unit scores the sum.
    """

    def __init__(self, seed: int = 5) -> None:
        rng = np.random.default_rng(seed)
        small = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        self.word_table = np.zeros((WORD_SLOTS, INPUT), np.float32)
        self.char_table = np.zeros((CHAR_SLOTS, INPUT), np.float32)
        self.weights = {}
        for side in "fb":
            self.weights[f"in_{side}"] = small(2 * INPUT, 3 * HIDDEN)
            self.weights[f"hidden_{side}"] = small(HIDDEN, 3 * HIDDEN)
            self.weights[f"bias_{side}"] = np.zeros(3 * HIDDEN, np.float32)
        self.weights["attend"] = small(2 * HIDDEN)
        self.weights["out"] = small(2 * HIDDEN)
        self.weights["out_bias"] = np.zeros(1, np.float32)

    def inputs(self, vocabulary: Vocabulary) -> np.ndarray:
        """The input of every distinct word; a last row of zeros stands for no word."""
        sums = np.zeros((len(vocabulary.words) + 1, 2 * INPUT), np.float32)
        sums[:-1, :INPUT] = self.word_table[vocabulary.words]
        has = vocabulary.run_counts > 0
        if has.any():
            totals = np.add.reduceat(self.char_table[vocabulary.runs], vocabulary.run_starts[has])
            sums[:-1, INPUT:][has] = totals / vocabulary.run_counts[has, None]
        return sums

    def gates(self, inputs: np.ndarray) -> dict[str, np.ndarray]:
        """What every distinct word adds to the gates of either direction."""
        return {side: inputs @ self.weights[f"in_{side}"] + self.weights[f"bias_{side}"] for side in "fb"}

    def _read(self, gates_in: np.ndarray, windows: np.ndarray, present: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        hidden, states = self.weights[f"hidden_{side}"], np.zeros((len(windows), windows.shape[1], HIDDEN), np.float32)
        h = np.zeros((len(windows), HIDDEN), np.float32)
        order = range(windows.shape[1]) if side == "f" else range(windows.shape[1] - 1, -1, -1)
        for t in order:
            x, u = gates_in[windows[:, t]], h @ hidden
            zr = sigmoid(x[:, : 2 * HIDDEN] + u[:, : 2 * HIDDEN])
            z, r = zr[:, :HIDDEN], zr[:, HIDDEN:]
            new = np.tanh(x[:, 2 * HIDDEN :] + r * u[:, 2 * HIDDEN :])
            step = (1 - z) * present[:, t, None]
            if keep is not None:
                keep.append((t, h, z, r, new, u[:, 2 * HIDDEN :]))
            h = h + step * (new - h)
            states[:, t] = h
        return states

    def score(self, gates: dict[str, np.ndarray], windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """A score before the logistic function for every window, a row of word numbers."""
        present = (windows < len(gates["f"]) - 1).astype(np.float32)
        sides = []
        for side in "fb":
            steps = keep.setdefault(side, []) if keep is not None else None
            sides.append(self._read(gates[side], windows, present, side, steps))
        states = np.concatenate(sides, 2)
        attention = states @ self.weights["attend"] - 1e9 * (1 - present)
        attention = np.exp(attention - attention.max(1, keepdims=True)) * present
        attention /= np.maximum(attention.sum(1, keepdims=True), 1e-9)
        pooled = np.einsum("nt,nth->nh", attention, states)
        if keep is not None:
            keep |= {"present": present, "states": states, "attention": attention, "pooled": pooled}
        return pooled @ self.weights["out"] + self.weights["out_bias"][0]

    def gradients(self, inputs: np.ndarray, windows: np.ndarray, labels: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean log loss for all weights and for the input of every distinct word."""
        keep: dict = {}
        error = (sigmoid(self.score(self.gates(inputs), windows, keep)) - labels).astype(np.float32) / len(labels)
        states, attention, w = keep["states"], keep["attention"], self.weights
        grads = {"out": keep["pooled"].T @ error, "out_bias": np.array([error.sum()], np.float32)}
        pooled = error[:, None] * w["out"]
        inner = np.einsum("nth,nh->nt", states, pooled)
        inner = attention * (inner - (attention * inner).sum(1, keepdims=True))
        grads["attend"] = np.einsum("nt,nth->h", inner, states)
        on_states = attention[:, :, None] * pooled[:, None, :] + inner[:, :, None] * w["attend"]
        on_inputs = np.zeros_like(inputs)
        for k, side in enumerate("fb"):
            hidden = w[f"hidden_{side}"]
            on_hidden, carried = np.zeros_like(hidden), np.zeros((len(windows), HIDDEN), np.float32)
            by_place = np.zeros((*windows.shape, 3 * HIDDEN), np.float32)
            for t, h, z, r, new, u in reversed(keep[side]):
                here = keep["present"][:, t, None]
                carried = carried + on_states[:, t, k * HIDDEN : (k + 1) * HIDDEN]
                on_new = carried * (1 - z) * here * (1 - new * new)
                on_z = carried * (h - new) * here * z * (1 - z)
                on_r = on_new * u * r * (1 - r)
                on_u = np.concatenate([on_z, on_r, on_new * r], 1)
                by_place[:, t] = np.concatenate([on_z, on_r, on_new], 1)
                on_hidden += h.T @ on_u
                carried = carried * (1 - (1 - z) * here) + on_u @ hidden.T
            on_gates = np.zeros((len(inputs), 3 * HIDDEN), np.float32)
            words, sums = sums_by(windows.ravel(), by_place.reshape(-1, 3 * HIDDEN))
            on_gates[words] = sums
            grads[f"hidden_{side}"], grads[f"bias_{side}"] = on_hidden, on_gates.sum(0)
            grads[f"in_{side}"] = inputs.T @ on_gates
            on_inputs += on_gates @ w[f"in_{side}"].T
        return grads, on_inputs
