"""Toxicity scores from how well two zstandard dictionaries compress each part of a text.

Both compressors know a dictionary trained on ordinary text; one also knows a dictionary trained on
what sets toxic text apart.  A window that the second compresses into fewer bytes speaks like toxic
text.  The largest savings among a text's windows, through a calibration fitted on texts that the
dictionaries were not trained on, give its score.

The toxic dictionary is trained on the word beginnings that are much more frequent in toxic than in
ordinary documents.  Trained on whole toxic texts, it fills up with ordinary words.
"""

from __future__ import annotations

import random
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from breadcast.llm.sampling import labelled_sample

#: Documents count as toxic from this score on.
TOXIC_FROM = 0.3
WINDOW_WORDS = 8
ORDINARY_BYTES, TOXIC_BYTES = 16_384, 1_024
#: A word beginning is telling when its uses in toxic text are at least this share of the documents and this many times those in other text.
LEAST_SHARE, LEAST_RATIO = 0.01, 12
_BEGINNINGS = range(5, 11)


@dataclass
class ToxicityModel:
    ordinary: bytes
    toxic: bytes
    weights: np.ndarray  # of the largest saving, the second, and 1

    def compressors(self):
        def over(content: bytes):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=3)
            return zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False).compress

        return over(self.ordinary), over(self.ordinary + self.toxic)


def windows(text: str) -> list[bytes]:
    words = text.split()
    return [" ".join(["", *words[at : at + WINDOW_WORDS]]).encode("utf-8", "replace") for at in range(0, len(words), WINDOW_WORDS)]


def savings(text: str, compressors) -> tuple[int, int]:
    """The two largest numbers of bytes that the toxic dictionary saves on a window of ``text``; 0 where there is none."""
    ordinary, toxic = compressors
    found = sorted([len(ordinary(w)) - len(toxic(w)) for w in windows(text)] + [0, 0])
    return found[-1], found[-2]


def _uses(texts: list[str]) -> Counter:
    """How many different words each word beginning follows; near copies of one text so count once."""
    pairs = {pair for text in texts for words in [text.split()] for pair in zip(["", *words], words)}
    return Counter(f" {word}"[:n] for _, word in pairs for n in _BEGINNINGS if len(word) + 1 >= n)


def _dictionary(size: int, samples: list[str], **options) -> bytes:
    try:
        return zstandard.train_dictionary(size, [s.encode("utf-8", "replace") for s in samples if s], steps=1, **options).as_bytes()
    except zstandard.ZstdError:  # too little text to choose from: all of it is the dictionary
        return "".join(samples).encode("utf-8", "replace")[-size:]


def _calibrate(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge."""
    rows, weights = np.column_stack([features, np.ones(len(features))]), np.zeros(features.shape[1] + 1)
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - chance) - 0.1 * weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(curve, slope)
    return weights


def train(samples: list[tuple[str, int]], toxic_share: float, ordinary_windows: int = 80_000) -> ToxicityModel:
    """Fits dictionaries on two thirds of (text, label) pairs and the calibration on the others.

    ``toxic_share`` is the share of toxic documents that scores are to assume.  The ordinary dictionary
    is trained on ``ordinary_windows`` windows at most, drawn at random.  Without samples to
    calibrate on, nothing is known to be toxic: the model gives every text a score of 0.
    """
    learned = [s for k, s in enumerate(samples) if k % 3]
    toxic, ordinary = [t for t, y in learned if y], [t for t, y in learned if not y]
    in_toxic, in_ordinary = _uses(toxic), _uses(ordinary)
    telling = {
        b
        for b, n in in_toxic.items()
        if n >= max(3, LEAST_SHARE * len(toxic)) and n / len(toxic) > LEAST_RATIO * (in_ordinary[b] + 0.5) / max(1, len(ordinary))
    }

    def telling_parts(text: str) -> str:
        parts = ([f" {word}"[:n] for n in _BEGINNINGS if f" {word}"[:n] in telling] for word in text.split())
        return "".join(found[-1] for found in parts if found)

    pieces = [w.decode("utf-8", "replace") for text in ordinary for w in windows(text)]
    random.Random(0).shuffle(pieces)
    model = ToxicityModel(
        _dictionary(ORDINARY_BYTES, pieces[:ordinary_windows], k=48, d=8), _dictionary(TOXIC_BYTES, [telling_parts(t) for t in toxic], k=24, d=6), np.array([0, 0, -np.inf])
    )
    others, compressors = samples[::3], model.compressors()
    labels = np.array([y for _, y in others], float)
    if labels.size:
        model.weights = _calibrate(np.array([savings(t, compressors) for t, _ in others], float), labels)
        odds = lambda share: np.log(np.clip(share, 1e-3, 0.999) / (1 - np.clip(share, 1e-3, 0.999)))
        model.weights[-1] += odds(toxic_share) - odds(labels.mean())
    return model


def learn(docs: DataFrame, labels: DataFrame, per_label: int = 3000) -> ToxicityModel:
    """Trains on about ``per_label`` texts at most of either kind; ``labels`` holds ``doc_id`` and ``toxic``, 0 or 1."""
    samples, counts = labelled_sample(docs, labels, "toxic", per_label)
    return train(samples, counts.get(1, 0) / max(1, sum(counts.values())))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Adds ``score``, 0 to 1 (replacing a column of that name), from each whole ``text`` alone; null counts as empty.

    A model that was trained without samples gives 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def toxicity(texts: pd.Series) -> pd.Series:
        compressors = shared.value.compressors()
        found = np.array([savings(t or "", compressors) for t in texts], float).reshape(-1, 2)
        if np.isneginf(shared.value.weights[2]):
            return pd.Series(np.zeros(len(found)))
        return pd.Series(1 / (1 + np.exp(-np.clip(found @ shared.value.weights[:2] + shared.value.weights[2], -30, 30))))

    return docs.withColumn("score", toxicity("text"))
