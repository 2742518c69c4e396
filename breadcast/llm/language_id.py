"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of ``WINDOW`` bytes in both directions and labels every position with a
probability for each language; a document's probabilities are the means over all its positions.
It is trained here, in numpy, by backpropagation through time.  The unit keeps an update gate and no
reset gate, which lets one matrix product and one ``tanh`` serve a whole step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from breadcast.llm.sampling import labelled_sample

WINDOW = 64
UNITS = 8
UNKNOWN = "und"
_WINDOWS_AT_ONCE = 2048


@dataclass
class ByteNetwork:
    """Weights by direction, U units and L languages: ``inputs`` (2, 2U, 256), ``recurrent`` (2, 2U, U), ``output`` (2, L, U), ``bias`` (L, 1)."""

    languages: list[str]
    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def states(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of B windows of T bytes: codes (T, 2, B), activations (T, 2, 2U, B), hidden states (T + 1, 2, U, B)."""
        steps, units = windows.shape[1], self.recurrent.shape[2]
        codes = np.stack([windows.T, windows.T[::-1]], axis=1).astype(np.int64)
        hidden = np.zeros((steps + 1, 2, units, len(windows)), np.float32)
        active = np.empty((steps, 2, 2 * units, len(windows)), np.float32)
        for t in range(steps):
            before, now = hidden[t], active[t]
            np.matmul(self.recurrent, before, out=now)
            for side in (0, 1):
                now[side] += self.inputs[side].take(codes[t, side], axis=1, mode="clip")
            np.tanh(now, out=now)
            new = now[:, units:]
            hidden[t + 1] = new + (0.5 + 0.5 * now[:, :units]) * (before - new)
        return codes, active, hidden

    def position_probabilities(self, hidden: np.ndarray) -> np.ndarray:
        """(T, L, B): each position sees the bytes up to it and, from the other side, those from it on."""
        scores = self.output[0] @ hidden[1:, 0] + self.output[1] @ hidden[:0:-1, 1] + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def document_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """(documents, L): the mean over all positions of each whole text."""
        lengths = np.array([len(t) for t in texts])
        windows = -(-lengths // WINDOW)
        first = np.concatenate([[0], np.cumsum(windows)])
        padded = np.frombuffer(b"".join(t.ljust(n * WINDOW, b" ") for t, n in zip(texts, windows.tolist())), np.uint8)
        padded = padded.reshape(-1, WINDOW)
        sums = np.zeros((len(padded), len(self.languages)), np.float32)
        for at in range(0, len(padded), _WINDOWS_AT_ONCE):
            _, _, hidden = self.states(padded[at : at + _WINDOWS_AT_ONCE])
            sums[at : at + _WINDOWS_AT_ONCE] = self.position_probabilities(hidden).sum(axis=0).T
        total = np.concatenate([np.zeros((1, sums.shape[1])), np.cumsum(sums, axis=0, dtype=np.float64)])
        return (total[first[1:]] - total[first[:-1]]) / np.maximum(windows * WINDOW, 1)[:, None]


def _gradients(net: ByteNetwork, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Of the mean cross-entropy over all positions, for each weight array."""
    units = net.recurrent.shape[2]
    codes, active, hidden = net.states(windows)
    error = net.position_probabilities(hidden)
    error[:, labels, np.arange(len(labels))] -= 1
    error /= error.shape[0] * error.shape[2]
    sides = hidden[1:, 0], hidden[:0:-1, 1]
    d_output = np.stack([(error @ side.transpose(0, 2, 1)).sum(axis=0) for side in sides])
    from_output = np.stack([net.output[0].T @ error, (net.output[1].T @ error)[::-1]], axis=1)
    d_active, d_recurrent = np.empty_like(active), np.zeros_like(net.recurrent)
    carried = np.zeros_like(hidden[0])
    for t in range(len(active) - 1, -1, -1):
        carried += from_output[t]
        gate, new, before = active[t, :, :units], active[t, :, units:], hidden[t]
        keep = 0.5 + 0.5 * gate
        d_active[t, :, :units] = carried * (before - new) * 0.5 * (1 - gate * gate)
        d_active[t, :, units:] = carried * (1 - keep) * (1 - new * new)
        d_recurrent += d_active[t] @ before.transpose(0, 2, 1)
        carried = carried * keep + net.recurrent.transpose(0, 2, 1) @ d_active[t]
    d_inputs = np.stack(
        [np.stack([np.bincount(codes[:, d].ravel(), d_active[:, d, k].ravel(), 256) for k in range(2 * units)]) for d in (0, 1)]
    )
    return [d_inputs.astype(np.float32), d_recurrent, d_output, error.sum(axis=(0, 2))[:, None]]


def train(samples: list[tuple[str, str]], steps: int = 400, batch: int = 256, rate: float = 0.02, seed: int = 7) -> ByteNetwork:
    """Fits the network to (text, language) pairs with Adam; batches draw all languages alike."""
    random = np.random.default_rng(seed)
    languages = sorted({language for _, language in samples})
    texts: list[list[bytes]] = [[] for _ in languages]
    for text, language in samples:
        encoded = text.encode("utf-8", "replace")
        if encoded.strip():
            texts[languages.index(language)].append(encoded)
    draw = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    net = ByteNetwork(languages, draw(2, 2 * UNITS, 256), draw(2, 2 * UNITS, UNITS), draw(2, len(languages), UNITS), np.zeros((len(languages), 1), np.float32))
    usable = [k for k, known in enumerate(texts) if known]
    weights = [net.inputs, net.recurrent, net.output, net.bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1 if usable else 1):
        labels = random.choice(usable, batch)
        windows = np.full((batch, WINDOW), 32, np.uint8)
        for row, k in enumerate(labels):
            text = texts[k][random.integers(len(texts[k]))]
            at = random.integers(max(1, len(text) - WINDOW + 1))
            part = np.frombuffer(text[at : at + WINDOW], np.uint8)
            windows[row, : len(part)] = part
        now = rate * (1 - step / (steps + 1))
        for w, gradient, mean, square in zip(weights, _gradients(net, windows, labels), means, squares):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            w -= now * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return net


def learn(docs: DataFrame, per_language: int = 1500) -> ByteNetwork:
    """Trains on at most about ``per_language`` texts of each language in ``docs`` (``text``, ``lang``)."""
    return train(labelled_sample(docs, docs, "lang", per_language)[0])


def predict(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` (its probability), replacing columns of these names.

    Reads nothing but ``text``.  A text that is null or has no letter is ``und`` with score 0, and so
    is every text when nothing was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        known, parts = shared.value, []
        for at in range(0, len(texts), 500):
            raw = [(t or "").encode("utf-8", "replace") for t in texts.iloc[at : at + 500]]
            if known.languages:
                chances = known.document_probabilities(raw)
                best = chances.argmax(axis=1)
                parts.append(pd.DataFrame({"lang": np.array(known.languages, object)[best], "score": chances.max(axis=1).clip(0, 1)}))
            else:
                parts.append(pd.DataFrame({"lang": [UNKNOWN] * len(raw), "score": 0.0}))
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"lang": [], "score": []})

    lettered: Column = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return (
        docs.withColumn("_found", identify("text"))
        .withColumn("lang_pred", F.when(lettered, F.col("_found.lang")).otherwise(UNKNOWN))
        .withColumn("score", F.when(lettered, F.col("_found.score")).otherwise(0.0))
        .drop("_found")
    )
