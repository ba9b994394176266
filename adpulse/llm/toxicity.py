"""Toxicity of texts whose offensive words may be disguised by look-alike signs, spacing or repetition.

Disguise is treated as a noisy channel.  A character model, counted over the
whole corpus, and the channel's costs decide by Viterbi decoding which letters
a suspicious span stands for; a linear model then scores the restored text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from adpulse.llm.linear import Training, fit, labelled_texts, sample_labels

#: Signs and the letters they stand for in disguised words.
LOOK_ALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
#: Cost, in log units, of a letter written as a sign, and of a letter written once more.
SIGN_COST, REPEAT_COST = 1.0, 0.2

_SIGNS = re.escape("".join(LOOK_ALIKES))
#: Spans that may be disguised: letters with signs, a letter three times or more, letters set apart.  None has a
#: greatest length, so no word is cut.
_SUSPECT = re.compile(
    rf"(?<![a-z{_SIGNS}])(?=[{_SIGNS}]*+[a-z])(?=[a-z]*+[{_SIGNS}])[a-z{_SIGNS}]{{3,}}"
    r"|(?<![a-z])(?=[a-z]*([a-z])\1\1)[a-z]{4,}"
    rf"|(?<![a-z{_SIGNS}])(?:[a-z{_SIGNS}][ ._\-]{{1,2}}){{3,}}[a-z{_SIGNS}](?![a-z{_SIGNS}])"
)
#: Signs that often stand beside a word as punctuation.
_BESIDE = "!*(|+"
_DOUBLED = re.compile(r"(.)[ ._\-]*\1")
_WORD = re.compile(rb"[a-z\x80-\xff]+")
#: Codes of the character model: 0 for anything between words, 1 to 26 for letters, 27 for letters outside ASCII.
_CODES = np.zeros(256, np.int64)
_CODES[97:123] = _CODES[65:91] = np.arange(1, 27)
_CODES[128:] = 27
_SIZE = 28


def character_model(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Log chance of each character after the two before it, counted over every whole text.

    Each task adds up its texts; the counts, one row per triple seen and
    task, are summed by Spark.  At most 28 ** 3 sums reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_SIZE**3, np.int64)
        for batch in batches:
            for text in batch["text"]:
                code = _CODES[np.frombuffer((" " + (text.as_py() or "") + " ").encode("utf-8", "replace"), np.uint8)]
                counts += np.bincount(code[:-2] * _SIZE**2 + code[1:-1] * _SIZE + code[2:], minlength=_SIZE**3)
        seen = np.flatnonzero(counts)
        yield pa.record_batch({"triple": seen.astype(np.int32), "n": counts[seen]})

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "triple int, n bigint")
    counts = np.zeros((_SIZE, _SIZE, _SIZE))
    for row in rows.groupBy("triple").agg(F.sum("n").alias("n")).collect():
        counts[np.unravel_index(row.triple, counts.shape)] = row.n
    pairs = counts.sum(0) + 0.5  # how often a character follows another
    smooth = pairs / pairs.sum(1, keepdims=True)
    return np.log((counts + 5 * smooth[None]) / (counts.sum(2, keepdims=True) + 5))


def restore(span: str, model: np.ndarray, repeats: bool = True) -> str:
    """The likeliest letters behind a span, by Viterbi decoding over its lattice of readings.

    A blank between letters set apart stands for nothing or for the end of a
    word; the words of the reading are separated by one space.  With
    ``repeats``, a letter written again may stand for one letter.
    """
    # A reading is a chain of its last letter and the reading before it, so long spans take time in proportion.
    beam: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    before = ""
    for sign in re.sub(r"[ ._\-]+", " ", span):
        step: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        if sign == " ":
            step.update(beam)
            for (a, b), (cost, text) in beam.items():
                total = cost - model[a, b, 0]
                if b and ((b, 0) not in step or total < step[b, 0][0]):
                    step[b, 0] = total, (" ", text)
            beam = step
            continue
        readings = [(x, SIGN_COST) for x in LOOK_ALIKES[sign]] if sign in LOOK_ALIKES else [(sign, 0.0)]
        for (a, b), (cost, text) in beam.items():
            options = [((b, c := ord(x) - 96), cost + extra - model[a, b, c], (x, text)) for x, extra in readings]
            if repeats and sign == before and b:
                options.append(((a, b), cost + REPEAT_COST, text))
            for state, total, reading in options:
                if state not in step or total < step[state][0]:
                    step[state] = (total, reading)
        beam, before = step, sign
    _, text = min(((cost - model[a, b, 0], text) for (a, b), (cost, text) in beam.items()), key=lambda end: end[0])
    letters = []
    while text:
        letters.append(text[0])
        text = text[1]
    return "".join(reversed(letters))


def span_words(span: str, model: np.ndarray) -> set[bytes]:
    """The words that a suspicious span may stand for.

    Where words end is the least certain part of a reading, so up to three
    neighbours also count as one word; and "as" may be "ass", so doubled letters are read both ways.
    """
    bare = span.strip(_BESIDE)
    words = set()
    for x in {span, bare} if _SUSPECT.fullmatch(bare) else {span}:
        for repeats in (True, False) if _DOUBLED.search(x) else (True,):
            parts = restore(x, model, repeats).split()
            words.update("".join(parts[k : k + n]).encode() for n in (1, 2, 3) for k in range(len(parts) - n + 1))
    return words


def restored_words(text: str, model: np.ndarray, known: dict[str, set[bytes]]) -> set[bytes]:
    """The distinct lower-case words of a text, with those in the readings of its suspicious spans added.

    ``known`` keeps the words of short spans for the next texts.
    """
    text = text.lower()
    words = set(_WORD.findall(text.encode("utf-8", "replace")))
    for span in {m[0] for m in _SUSPECT.finditer(text)}:
        found = known.get(span)
        if found is None:
            found = span_words(span, model)
            if len(span) <= 40:
                if len(known) > 100_000:  # only a cache
                    known.clear()
                known[span] = found
        words |= found
    return words


def word_features(word: bytes, buckets: int) -> list[int]:
    """A word's hashed features: itself and its beginnings, since endings vary."""
    return [crc32(word) % buckets] + [crc32(b"^" + word[:n]) % buckets for n in (4, 5, 6) if len(word) >= n]


def train_toxicity(
    docs: DataFrame, labels: DataFrame, usable: Column, how: Training = Training(alpha=1.0, l1=4.0, passes=6)
) -> tuple[np.ndarray, np.ndarray]:
    """The character model of all ``docs``, and weights learnt from ``labels.toxic`` where the row is ``usable``."""
    model = character_model(docs)
    spans: dict[str, set[bytes]] = {}

    def features(text: str) -> tuple[np.ndarray, np.ndarray]:
        at = np.array(sorted({f for w in restored_words(text, model, spans) for f in word_features(w, how.buckets)}), np.int64)
        return at, np.ones(len(at))

    sample = sample_labels(labels, "toxic", usable, how.sample_rows)
    return model, fit(labelled_texts(docs, sample), features, how)


def toxicity_score(text: Column, model: np.ndarray, weights: np.ndarray) -> Column:
    """The chance, 0 to 1, that a whole text is toxic; null counts as empty.

    Both models have a fixed size whatever the data, and are broadcast.
    """
    shared = SparkSession.active().sparkContext.broadcast((model, weights))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model, w = shared.value
        buckets = len(w) - 1
        used = set(np.flatnonzero(w[:-1]).tolist())
        known: dict[bytes, tuple[int, ...]] = {}
        spans: dict[str, set[bytes]] = {}
        for texts in batches:
            sums = []
            for text in texts:
                hits: set[int] = set()
                for word in restored_words(text or "", model, spans):
                    found = known.get(word)
                    if found is None:
                        found = known[word] = tuple(f for f in word_features(word, buckets) if f in used)
                    hits.update(found)
                sums.append(float(w[list(hits)].sum() + w[-1]))
                if len(known) > 300_000:  # only a cache: words are looked up again
                    known.clear()
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))), dtype="float64")

    return score(text)
