"""Document quality by logistic regression over hashed word n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from adpulse.llm.linear import Training, fit, labelled_texts, sample_labels

#: A word (letters, digits, any character outside ASCII) or a run of other signs, in UTF-8.
_TOKEN = re.compile(rb"[0-9a-z_\x80-\xff]+|[^\s0-9a-z_\x80-\xff]+")
#: Stand for a word that repeats the one before it, and the one before that.
_AGAIN, _AGAIN_AFTER_ONE = np.uint32(2654435761), np.uint32(2246822519)


def ngram_features(buckets: int):
    """Word and word-pair features, hashed; each is the square root of its share of the text."""

    def run(text: str) -> tuple[np.ndarray, np.ndarray]:
        words = np.fromiter(map(crc32, _TOKEN.findall(text.encode("utf-8", "replace").lower())), np.uint32)
        pairs = np.where(words[1:] == words[:-1], _AGAIN, words[:-1] * np.uint32(31) + words[1:])
        skips = np.full(np.count_nonzero(words[2:] == words[:-2]), _AGAIN_AFTER_ONE)
        at, counts = np.unique(np.concatenate([words, pairs, skips]) % np.uint32(buckets), return_counts=True)
        return at.astype(np.int64), np.sqrt(counts / max(1, counts.sum()))

    return run


def train_quality(docs: DataFrame, labels: DataFrame, usable: Column, how: Training = Training(alpha=1.0, l1=0.05)) -> np.ndarray:
    """Weights learnt from the texts whose ``labels.quality`` is known and whose label row is ``usable``."""
    sample = sample_labels(labels, "quality", usable, how.sample_rows)
    return fit(labelled_texts(docs, sample), ngram_features(how.buckets), how)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """The chance, 0 to 1, that a whole text is of good quality; null counts as empty.

    The weight vector has a fixed size whatever the data, and is broadcast.
    """
    features = ngram_features(len(weights) - 1)
    shared = _share(weights)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        w = shared.value
        for texts in batches:
            sums = []
            for text in texts:
                at, x = features(text or "")
                sums.append(float(w[at] @ x + w[-1]))
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))), dtype="float64")

    return score(text)


def _share(value):
    from pyspark.sql import SparkSession

    return SparkSession.active().sparkContext.broadcast(value)


def keep_good(docs: DataFrame, weights: np.ndarray, least: float = 0.5) -> DataFrame:
    """Return ``docs``, all columns, without the texts that score below ``least``."""
    return docs.where(quality_score(F.col("text"), weights) >= least)
