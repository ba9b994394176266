"""Language identification that fuses text, declared language, address suffix and host habits.

Every source of evidence is a log likelihood per language, and the languages'
posterior is their sum.  What a declared language or a host is worth is counted
over the whole table with grouped sums of the text's own verdicts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from adpulse.runtime import checkpoint_dir

#: Hashed byte triples of the text model.
CELLS = 1 << 15
#: Overlapping triples are no independent evidence: the text counts as this many at most.
TEXT_WEIGHT = 60.0
#: Rows that a suffix or host must have before its own habits outweigh those above it.
SMOOTHING = 10.0
UNDETERMINED = "und"
_MARKUP = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")


@dataclass(frozen=True)
class TextModel:
    """Languages, the last being undetermined text, and the log chance of each triple in them."""

    languages: tuple[str, ...]
    table: np.ndarray


#: ASCII letters, lower-cased, and bytes of other letters; anything else separates words.
_LETTERS = bytes(c if c > 127 or 97 <= c < 123 else c + 32 if 65 <= c < 91 else 32 for c in range(256))


def _triples(text: str) -> np.ndarray:
    words = text.lower().encode("utf-8", "replace").translate(_LETTERS).split()
    codes = np.frombuffer(b" " + b" ".join(words) + b" ", np.uint8).astype(np.uint32)
    return ((codes[:-2] * 7919 + codes[1:-1]) * 7919 + codes[2:]) % CELLS


def train_text_model(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", sample_rows: int = 5_000) -> TextModel:
    """Learn triples per language from all its labelled texts, or from about ``sample_rows`` of them if it has more.

    Every language with 5 texts in the whole table is in the model, however large the table is.
    A last, undetermined language gives every triple the same chance.
    """
    rows = docs.select(F.lower(F.trim(lang_col)).alias("lang"), F.col(text_col).alias("text")).where("lang <> '' and text <> ''")
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).where("n >= 5").collect()}
    languages = sorted(sizes)
    shares = docs.sparkSession.createDataFrame([(x, sample_rows / n) for x, n in sizes.items()], "lang string, share double")
    # Rows are drawn one by one, so that copies of one text are not all in or all out.
    rows = rows.withColumn("draw", F.rand(7)).join(F.broadcast(shares), "lang").where("draw < share").select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                sums.setdefault(lang, np.zeros(CELLS, np.int64))
                sums[lang] += np.bincount(_triples(text.as_py()), minlength=CELLS)
        for lang, counts in sums.items():
            seen = np.flatnonzero(counts)
            yield pa.record_batch({"lang": [lang] * len(seen), "cell": seen.astype(np.int32), "n": counts[seen]})

    sums = rows.mapInArrow(count, "lang string, cell int, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
    counts = sums.toPandas()
    table = np.zeros((len(languages) + 1, CELLS), np.float32)
    for k, lang in enumerate(languages):
        own = counts[counts.lang == lang]
        table[k, own.cell] = own.n
    table = np.log((table + 0.1) / (table + 0.1).sum(1, keepdims=True))
    return TextModel((*languages, UNDETERMINED), table.astype(np.float32))


def text_evidence(text: Column, model: TextModel, markup: bool = False) -> Column:
    """Log likelihood of a whole text in each language of the model; all zero for one without letters."""
    shared = SparkSession.active().sparkContext.broadcast(model.table)

    @F.pandas_udf("array<double>")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            rows = []
            for text in texts:
                text = _MARKUP.sub(" ", text) if markup and text else text or ""
                counts = np.bincount(_triples(text), minlength=CELLS)
                if not counts.any():
                    rows.append(np.zeros(len(shared.value)))
                    continue
                seen = np.flatnonzero(counts)
                weight = min(counts.sum() / 3, TEXT_WEIGHT) / counts.sum()
                rows.append((shared.value[:, seen] @ counts[seen]).astype(float) * weight)
            yield pd.Series(rows)

    return score(text)


def _above_best(scores: Column, best: Column) -> Column:
    """Sum of each score's likelihood as a share of the best one's; its inverse is the best one's posterior."""
    return F.aggregate(scores, F.lit(0.0), lambda total, x: total + F.exp(x - best))


def identify(
    rows: DataFrame, model: TextModel, text: Column, declared: Column, suffix: Column, host: Column,
    id_col: str = "doc_id", markup: bool = False, least: float = 0.5,
) -> DataFrame:
    """Name each row's language from all its evidence.

    Returns one row per input row: the id, ``language``, ``confidence`` (its
    posterior) and ``text_language`` (by the text alone).  Missing evidence
    of any kind counts for nothing.  A posterior below ``least`` gives ``und``.
    Host habits are smoothed towards those of the suffix, and these towards all rows; a
    row's own text is left out of the habits that judge it.
    """
    checkpoint_dir(rows.sparkSession)
    n = len(model.languages)
    ks = range(n)
    seen = rows.select(
        F.col(id_col).alias("_id"), F.lower(declared).alias("_declared"), F.lower(suffix).alias("_suffix"),
        F.lower(host).alias("_host"), text_evidence(text, model, markup).alias("_text"),
    )
    seen = seen.withColumn("_best", F.array_max("_text")).withColumn("_sum", _above_best(F.col("_text"), F.col("_best")))
    seen = seen.select("*", *[(F.exp(F.col("_text")[k] - F.col("_best")) / F.col("_sum")).alias(f"p{k}") for k in ks])
    seen = seen.drop("_best", "_sum").checkpoint()

    def habits(key: str, name: str) -> DataFrame:
        sums = [F.sum(f"p{k}").alias(f"{name}{k}") for k in ks]
        return seen.where(F.col(key).isNotNull()).groupBy(F.col(key).alias(name)).agg(F.count("*").alias(f"{name}_n"), *sums)

    totals = seen.agg(F.count("*").alias("n"), *[F.sum(f"p{k}").alias(f"p{k}") for k in ks]).first()
    overall = [((totals[f"p{k}"] or 0.0) + 1 / n) / ((totals["n"] or 0) + 1) for k in ks]
    out = seen
    for key, name in (("_declared", "d"), ("_suffix", "s"), ("_host", "h")):
        out = out.join(habits(key, name), F.col(key) == F.col(name), "left")

    def smoothed(name: str, k: int, above: Column) -> Column:
        own = F.greatest(F.col(f"{name}{k}") - F.col(f"p{k}"), F.lit(0.0))
        return F.coalesce((own + SMOOTHING * above) / (F.col(f"{name}_n") - 1 + SMOOTHING), above)

    scores = []
    for k in ks:
        whole = F.lit(overall[k])
        prior = smoothed("h", k, smoothed("s", k, whole))
        # P(declared | language) up to a factor that all languages share.
        said = F.log(smoothed("d", k, whole) / whole)
        scores.append(F.col("_text")[k] + F.log(prior) + said)
    out = out.select("_id", "_text", F.array(*scores).alias("_scores")).withColumn("_best", F.array_max("_scores"))
    names = F.array(*map(F.lit, model.languages))
    confidence = 1 / _above_best(F.col("_scores"), F.col("_best"))
    best = names[F.array_position("_scores", F.col("_best")).cast("int") - 1]
    by_text = names[F.array_position("_text", F.array_max("_text")).cast("int") - 1]
    return out.select(
        F.col("_id").alias(id_col), F.when(confidence >= least, best).otherwise(UNDETERMINED).alias("language"),
        confidence.alias("confidence"), F.when(F.array_min("_text") < 0, by_text).alias("text_language"),
    )


def identify_pages(pages: DataFrame, model: TextModel) -> DataFrame:
    """Name the language of every web page (``page_id``, ``url``, ``html``) from its text, markup and address."""
    from adpulse.llm.urlfilter import host_of

    declared = F.nullif(F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2,3})", 1), F.lit(""))
    host = F.nullif(host_of(F.col("url")), F.lit(""))
    suffix = F.nullif(F.regexp_extract(host, r"\.([^.:]+)(:\d*)?$", 1), F.lit(""))
    return identify(pages, model, F.col("html"), declared, suffix, host, "page_id", markup=True)


def keep_known_languages(docs: DataFrame, model: TextModel) -> DataFrame:
    """Return ``docs``, all columns, without the texts whose language cannot be determined.

    The column ``lang`` counts as the declared language and ``source`` as the
    host.  Rows without an id cannot be named and stay.
    """
    found = identify(docs, model, F.col("text"), F.col("lang"), F.lit(None).cast("string"), F.col("source"))
    gone = found.where(F.col("language") == UNDETERMINED).select(F.col("doc_id").alias("_gone")).distinct()
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
