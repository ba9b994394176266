"""Sparse logistic regression over hashed features, trained with follow-the-regularised-leader updates."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

#: Features of one text: positions in the hashed weight vector, and their values.
Featurizer = Callable[[str], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Training:
    """Settings of a fit.  ``sample_rows`` bounds the labelled texts that are learnt from."""

    buckets: int = 1 << 20
    sample_rows: int = 24_000
    shard_rows: int = 4_000
    passes: int = 3
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 0.5
    l2: float = 1.0


def _fit_shard(features: Featurizer, how: Training) -> Callable:
    def run(table: pa.Table) -> pa.Table:
        rows = [(features(t or ""), y) for t, y in zip(table["text"].to_pylist(), table["label"].to_pylist())]
        rng = np.random.default_rng(7)
        z, n, bias_z, bias_n = np.zeros(how.buckets), np.zeros(how.buckets), 0.0, 0.0

        def leader(z, n):
            return np.where(np.abs(z) <= how.l1, 0.0, (np.sign(z) * how.l1 - z) / ((how.beta + np.sqrt(n)) / how.alpha + how.l2))

        for _ in range(how.passes):
            for k in rng.permutation(len(rows)):
                (at, x), y = rows[k]
                w = leader(z[at], n[at])
                b = -bias_z * how.alpha / (how.beta + np.sqrt(bias_n))
                p = 1 / (1 + np.exp(-np.clip(w @ x + b, -35, 35)))
                g = (p - y) * x
                step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / how.alpha
                z[at] += g - step * w
                n[at] += g * g
                bias_z += (p - y) - (np.sqrt(bias_n + (p - y) ** 2) - np.sqrt(bias_n)) / how.alpha * b
                bias_n += (p - y) ** 2
        b = -bias_z * how.alpha / (how.beta + np.sqrt(bias_n))
        weights = np.append(leader(z, n), b).astype(np.float32)
        return pa.table({"weights": pa.array([weights.tobytes()], pa.binary())})

    return run


def fit(examples: DataFrame, features: Featurizer, how: Training = Training()) -> np.ndarray:
    """Learn weights, the bias last, from ``examples`` (``doc_id``, ``text``, ``label`` 0 or 1).

    ``examples`` must be bounded (see ``sample_labels``).  Its rows are dealt
    by id over shards of about ``shard_rows``; each shard trains a model in one task,
    and the models are averaged.  Without examples all weights are zero.
    """
    shards = -(-examples.select("doc_id").count() // how.shard_rows)
    shard = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(max(1, shards)))
    models = (
        examples.select(shard.alias("shard"), "text", F.col("label").cast("double").alias("label"))
        .groupBy("shard").applyInArrow(_fit_shard(features, how), "weights binary").collect()
    )
    if not models:
        return np.zeros(how.buckets + 1, np.float32)
    return np.mean([np.frombuffer(m.weights, np.float32) for m in models], axis=0)


def sample_labels(labels: DataFrame, label: str, usable, rows: int) -> DataFrame:
    """``(doc_id, label)`` of about ``rows`` labelled ids at most, chosen by a hash of the id.

    ``usable`` says which ids may be learnt from; null labels are left out.
    """
    known = labels.where(F.col(label).isNotNull() & usable).select("doc_id", F.col(label).alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    return known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Join sampled labels to their texts; the sample is bounded, so it may be broadcast."""
    return docs.select("doc_id", "text").join(F.broadcast(labels), "doc_id")
