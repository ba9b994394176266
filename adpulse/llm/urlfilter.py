"""Address filter: explicit rules first, then naive Bayes over the words hidden in host names and paths."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Words that mark an address as unwanted when one stands apart in its host name; they label the training addresses.
UNWANTED_WORDS = (
    "ads", "adult", "adserver", "banner", "bet", "bets", "betting", "casino", "coupons", "escort", "gambling", "jackpot",
    "lottery", "nude", "pharmacy", "pills", "poker", "porn", "sex", "slots", "spam", "torrent", "track", "tracker", "viagra",
    "warez", "xxx",
)
#: Cells of the hashed word and weight tables; their size does not depend on the data.
CELLS = 1 << 20
_LETTERS = re.compile(r"[^\W\d_]+")
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without a ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest of the ``(verdict, host/path)`` rules that fits, or null.

    A rule fits its host and all subdomains when the path starts with the rule's.
    """
    found = F.lit(None).cast("string")
    for _, rule in sorted(rules, key=lambda r: len(r[1])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def _cell(word: str) -> int:
    return crc32(word.encode()) % CELLS


def _sums(rows: DataFrame, width: int) -> np.ndarray:
    """Add up ``(cell, side)`` rows into a table of fixed size, with one cell more for counting addresses."""
    table = np.zeros((width, CELLS + 1))
    counted = rows.groupBy("side", "cell").agg(F.count("*").alias("n")).toPandas()
    table[counted["side"].to_numpy(int), counted["cell"].to_numpy(int)] = counted["n"]
    return table


def split_name(name: str, counts: np.ndarray, total: float) -> list[str]:
    """Split a run of letters into the likeliest words by Viterbi search under word frequencies.

    An unknown word costs more with every letter, so a name without known
    words stays whole.  The name itself counts as a word only as often as other
    domain names have it.  A run of more than 63 letters, which no part of a
    host name may have, also stays whole.
    """
    if len(name) > 63:
        return [name]
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        options = []
        for start in range(end):
            word = name[start:end]
            seen = counts[_cell(word)] - (word == name) if len(word) > 1 else 0
            options.append((best[start][0] + (np.log(seen / total) if seen > 0 else -np.log(total) - 2.5 * len(word)), start))
        best.append(max(options))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def address_words(host: str, path: str, counts: np.ndarray, total: float, known: dict[str, list[str]]) -> list[str]:
    """The words of an address: segmented host names without the last label, and the path's words as they stand."""
    words = known.get(host)
    if words is None:
        if len(known) > 100_000:  # only a cache
            known.clear()
        names = _LETTERS.findall(host.rpartition(".")[0])
        words = known[host] = [w for name in names for w in split_name(name, counts, total)]
    return words + ["/" + w for w in _LETTERS.findall(path.lower())]


def name_words(hosts: DataFrame) -> DataFrame:
    """The words (``word``) that stand apart in host names (``host``), each once per domain name that has it.

    ``a.b.com`` and ``c.b.com`` share the domain name ``b.com``, whose words
    count once however many pages and subdomains it has.  The last label has no words.
    """
    labels = hosts.distinct().select(F.split(F.regexp_replace("host", r"^.*@|:\d*$", ""), r"\.").alias("labels"))
    size = F.size("labels")
    ends = F.transform(F.sequence(F.lit(1), size - 1), lambda k: F.array_join(F.slice("labels", k, size), "."))
    names = labels.where(size > 1).select(F.explode(ends).alias("name")).distinct()
    words = F.regexp_extract_all(F.substring_index("name", ".", 1), F.lit(r"(\p{L}+)"), F.lit(1))
    return names.select(F.explode(F.array_distinct(words)).alias("word"))


def train_url_model(pages: DataFrame, unwanted: Sequence[str] = UNWANTED_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Word frequencies over all domain names, and naive Bayes weights over every address of ``pages`` (``url``).

    An address is an unwanted example when a word of ``unwanted`` stands apart in
    its host name, and a wanted one otherwise.  One whose host name may hide such
    a word among others is neither.  The weights then carry over to
    names that run words together and to words that keep such company.
    """
    rows = pages.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    cell = F.pmod(F.crc32("word"), F.lit(CELLS)).alias("cell")
    counts = _sums(name_words(rows.select("host")).select(F.lit(0).alias("side"), cell), 1)[0]
    for seed in unwanted:
        counts[_cell(seed)] += 1
    total = counts.sum()
    shared = SparkSession.active().sparkContext.broadcast(counts)
    seeds = set(unwanted)

    @F.pandas_udf("array<int>")
    def cells(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known: dict[str, list[str]] = {}
        for hosts, paths, sides in batches:
            found = []
            for host, path, side in zip(hosts, paths, sides):
                words = address_words(host, path, shared.value, total, known)
                found.append([CELLS, *map(_cell, words)] if side or seeds.isdisjoint(words) else [])
            yield pd.Series(found)

    names = F.regexp_extract_all(F.regexp_replace("host", r"\.[^.]*$", ""), F.lit(r"(\p{L}+)"), F.lit(1))
    bad = F.arrays_overlap(names, F.array(*map(F.lit, unwanted))).cast("int")
    tokens = _sums(rows.select(bad.alias("side"), F.explode(cells("host", "path", bad)).alias("cell")), 2)
    wanted, unwelcome = tokens[:, CELLS]
    tokens = tokens[:, :CELLS]
    vocabulary = np.count_nonzero(tokens.sum(0)) + 1
    chance = (tokens + 1) / (tokens.sum(1, keepdims=True) + vocabulary)
    prior = np.log((unwelcome + 1) / (wanted + 1))
    return counts, np.append(np.where(tokens.any(0), np.log(chance[1] / chance[0]), 0.0), prior)


def unwanted_score(host: Column, path: Column, model: tuple[np.ndarray, np.ndarray]) -> Column:
    """The chance, 0 to 1, that an address is unwanted; words never seen do not count."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        counts, weights = shared.value
        total, known = counts.sum(), {}
        for hosts, paths in batches:
            sums = [
                weights[-1] + sum(weights[_cell(w)] for w in address_words(h, p, counts, total, known))
                for h, p in zip(hosts, paths)
            ]
            yield pd.Series(1 / (1 + np.exp(-np.clip(sums, -35, 35))), dtype="float64")

    return score(host, path)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Allow or block every address: by the longest rule that fits, else by the learnt score.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``
    (null without one), ``verdict`` and ``unwanted``, the score.  A null
    address, or one without ``://``, has an empty host and path and is judged
    by the prior.  Other columns are not read.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    model = train_url_model(rows)
    rows = rows.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    verdicts = F.create_map(*[F.lit(x) for verdict, rule in rules for x in (rule, verdict)]) if rules else None
    rows = rows.select(
        "*", matching_rule(F.col("host"), F.col("path"), rules).alias("rule"),
        unwanted_score(F.col("host"), F.col("path"), model).alias("unwanted"),
    )
    learnt = F.when(F.col("unwanted") >= 0.5, "block").otherwise("allow")
    verdict = F.coalesce(verdicts[F.col("rule")], learnt) if rules else learnt
    return rows.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "unwanted")
