"""Phrase collocations by dynamic itemset counting.

The texts are dealt into shards, as hashes of their words, that are scanned in turn, again and again.
Phrases of all lengths are counted side by side: a phrase starts to count with
the first scan after both phrases that are one word shorter have reached the
threshold, wherever in the cycle that is, and stops after one full cycle, when
it has met every shard once.  So most long phrases are counted while the short
ones still are, and none is counted that cannot be frequent.

While they grow, phrases are counted by a 64-bit hash, and tasks know those that
have reached the threshold by a bitmap of fixed size.  Where two phrases share a
hash or a bit, one of them only starts to count too early; it still meets each
shard once, as bits are never taken back and a phrase stops one cycle after the
bits that let it start were all set.  A last cycle counts the phrases that have
grown by their words, in the texts themselves, which makes the counts exact.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from adpulse.operators.topk import top_per_group
from adpulse.runtime import scratch_path

#: Size of the bitmap of grown phrases, as a power of two; and of the parts in which Spark builds it.
FILTER_BITS, PART_BITS = 26, 15
#: Bytes of text that a task counts at once.
SLICE_BYTES = 4 << 20
#: Rows of counts that a task adds up before it sends them on.
HELD_ROWS = 1 << 20
#: Partitions of the texts that a task of the last cycle reads in turn, so that it sends on a phrase of them all once.
PARTS_PER_TASK = 4
_BREAKS = "[.,;:!?\n\x0b\x0c\r]"
_HASHED, _NAMED = "hash bigint, count bigint", "lang string, phrase string, words int, count bigint"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _has(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bits of the phrases are set; a hash's first bits say where."""
    slots = (hashes >> np.uint64(65 - (8 * len(bits)).bit_length())).astype(np.int64)
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def _hashed(values: pa.Array) -> np.ndarray:
    return pd.util.hash_array(np.array(values.to_pylist(), object), categorize=False)


class Slice:
    """The words of some texts, as numbers that also say their language, with marks where no phrase goes on."""

    def __init__(self, langs: pa.Array, texts: pa.Array):
        # A full stop of its own stands for marks, line ends and the ends of texts.
        plain = pc.binary_join_element_wise(pc.replace_substring_regex(pc.ascii_lower(texts), _BREAKS, " . "), ".", " ")
        split = pc.ascii_split_whitespace(plain)
        found, spoken = split.flatten().dictionary_encode(), langs.dictionary_encode()
        self.found, self.spoken, self.ends = found.dictionary, spoken.dictionary, split.offsets.to_numpy()
        lang_of = np.repeat(spoken.indices.to_numpy(), np.diff(self.ends))
        both = pa.array(found.indices.to_numpy().astype(np.int64) * len(self.spoken) + lang_of).dictionary_encode()
        self.word, self.lang = np.divmod(both.dictionary.to_numpy(), len(self.spoken))
        self.at = both.indices.to_numpy()
        hashes = (_hashed(self.found)[self.word] ^ _hashed(self.spoken)[self.lang] * _MIX) * _MIX | np.uint64(1)
        hashes[pc.is_in(self.found, value_set=pa.array([".", ""])).to_numpy(zero_copy_only=False)[self.word]] = 0
        #: One hash per word; marks have 0.
        self.hashes = hashes[self.at]


def _longer(hashes: np.ndarray, single: np.ndarray, words: int) -> np.ndarray:
    """The hashes of the phrases of ``words`` words, from those of one word less."""
    out = hashes * _MIX
    out[: len(out) - words + 1] += single[words - 1 :]
    return out


def _both(flags: np.ndarray) -> np.ndarray:
    """Where a phrase and the one that starts a word later have the flag."""
    return np.append(flags[:-1] & flags[1:], False)


def count_growing(single: np.ndarray, grown: np.ndarray, done: np.ndarray, longest: int, first_cycle: bool) -> Iterator[pa.RecordBatch]:
    """Count, by hash, the phrases that ``grown`` lets start and ``done`` does not yet stop; single words in the first cycle."""
    hashes, live = single, single != 0
    stopped = np.zeros_like(live) if first_cycle else live
    for words in range(1, longest + 1):
        if words > 1:
            live, stopped = _both(live & _has(grown, hashes)), _both(stopped & _has(done, hashes))
            if not live.any():
                return
            hashes = _longer(hashes, single, words)
        counts = pa.array(hashes[live & ~stopped].view(np.int64)).value_counts()
        if len(counts):
            yield pa.record_batch(counts.flatten(), names=["hash", "count"])


def count_named(part: Slice, grown: np.ndarray, longest: int) -> Iterator[pa.RecordBatch]:
    """Count the phrases that have grown by their words, the longest ones that can be frequent, and, as a phrase of none, all words."""

    def counted(words: int, places: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        counts = np.bincount(codes)
        examples = np.zeros(len(counts), np.int64)
        examples[codes] = places
        examples, counts = examples[counts > 0], counts[counts > 0]
        parts = [part.found.take(pa.array(part.word[part.at[examples + i]])) for i in range(words)]
        return pa.record_batch({
            "lang": part.spoken.take(pa.array(part.lang[part.at[examples]])),
            "phrase": pc.binary_join_element_wise(*parts, " ") if parts else pa.array([""] * len(examples), pa.string()),
            "words": pa.array(np.full(len(examples), words, np.int32)), "count": pa.array(counts.astype(np.int64)),
        })

    hashes, code, live = part.hashes, part.at.astype(np.int64), part.hashes != 0
    places = np.flatnonzero(live)
    yield counted(0, places, part.lang[part.at[places]])
    for words in range(1, longest + 1):
        if words > 1:
            live, hashes = _both(live), _longer(hashes, part.hashes, words)
        if words < longest:
            live = live & _has(grown, hashes)
        places = np.flatnonzero(live)
        if words > 1:
            # A phrase is told by the number of the one without its last word, and that word.
            keys = code[places] * len(part.word) + part.at[places + words - 1]
            code[places] = pa.array(keys).dictionary_encode().indices.to_numpy()
        if not len(places):
            return
        yield counted(words, places, code[places])


def _slices(batch: pa.RecordBatch, column: str, size: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``size`` bytes."""
    ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // size, prepend=-1))
    for a, b in zip(cuts, [*cuts[1:], len(ends)]):
        yield batch.slice(a, b - a)


def _hash_words(shards: int) -> Callable:
    """Turn each text into the hashes of its words and deal it to a shard."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId()
        for batch in batches:
            for rows in _slices(batch, "text", SLICE_BYTES):
                part = Slice(rows["lang"], rows["text"])
                cuts = pa.py_buffer((part.ends * 8).astype(np.int32))
                words = pa.Array.from_buffers(pa.binary(), rows.num_rows, [None, cuts, pa.py_buffer(part.hashes)])
                yield pa.record_batch({"shard": pa.array((np.arange(rows.num_rows) + first) % shards, pa.int32()), "words": words})

    return run


def _count_growing(filters: list[np.ndarray], *how) -> Callable:
    packed = [zlib.compress(x.tobytes(), 1) for x in filters]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = [np.frombuffer(zlib.decompress(x), np.uint8) for x in packed]
        for batch in batches:
            for rows in _slices(batch, "words", 2 * SLICE_BYTES):
                yield from count_growing(np.frombuffer(b"".join(rows["words"].to_pylist()), np.uint64), *bits, *how)

    return run


def add_up(counts: Iterator[pa.RecordBatch], held_rows: int = HELD_ROWS) -> Iterator[pa.RecordBatch]:
    """Add up the counts of equal phrases, as far as ``held_rows`` rows hold them, so that common phrases are sent on once."""
    held, rows = [], 0

    def added() -> pa.Table:
        sums = pa.Table.from_batches(held).group_by(["lang", "phrase", "words"]).aggregate([("count", "sum")])
        return sums.rename_columns({"count_sum": "count"}).select(["lang", "phrase", "words", "count"])

    for batch in counts:
        held.append(batch)
        rows += batch.num_rows
        if rows > held_rows:
            table = added()
            held, rows = table.to_batches(), table.num_rows
            if 2 * rows > held_rows:
                yield from held
                held, rows = [], 0
    if held:
        yield from added().to_batches()


def in_longer_tasks(texts: DataFrame, parts: int) -> DataFrame:
    """Have each task read up to ``PARTS_PER_TASK`` of the ``parts`` partitions, as long as every core has a task."""
    cores = texts.sparkSession.sparkContext.defaultParallelism
    return texts.coalesce(cores * max(1, -(-parts // (cores * PARTS_PER_TASK))))


def _count_named(grown: np.ndarray, longest: int) -> Callable:
    packed = zlib.compress(grown.tobytes(), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(zlib.decompress(packed), np.uint8)
        slices = (rows for batch in batches for rows in _slices(batch, "text", SLICE_BYTES))
        yield from add_up(counts for rows in slices for counts in count_named(Slice(rows["lang"], rows["text"]), bits, longest))

    return run


def frequent_phrases(
    docs: DataFrame, least: int, longest: int = 5, shards: int = 3, group_col: str = "lang", text_col: str = "text", filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """Count every phrase of up to ``longest`` words that occurs ``least`` times or more in a language.

    Returns ``lang``, ``phrase``, ``words`` and ``count``; the row without words
    counts all words of the language.  Counts are exact with a bitmap of any
    size (``2 ** filter_bits``, 15 at least); a larger one spares counting more
    of the phrases that cannot be frequent.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(group_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    dealt = texts.mapInArrow(_hash_words(shards), "shard int, words binary")
    dealt.write.partitionBy("shard").option("compression", "zstd").parquet(f"{path}/words")
    words = spark.read.schema("words binary, shard int").parquet(f"{path}/words")

    state, grown, scan = None, [np.zeros(1 << filter_bits - 3, np.uint8)], 0
    while scan < shards or not np.array_equal(grown[scan], grown[scan - shards]):
        filters = [grown[scan], grown[max(0, scan - shards)]]
        counts = words.where(F.col("shard") == scan % shards).select("words").mapInArrow(
            _count_growing(filters, longest - 1, scan < shards), _HASHED
        ).withColumn("since", F.lit(scan))
        if state is not None:
            counts = counts.unionByName(state)
        # What has grown is in the bitmap, and what has met every shard is done; only the rest counts on.
        counts.groupBy("hash").agg(F.sum("count").alias("count"), F.min("since").alias("since")).write.parquet(f"{path}/scan={scan}")
        total = spark.read.parquet(f"{path}/scan={scan}")
        state = total.where((F.col("count") < least) & (F.col("since") + shards - 1 > scan))
        grown.append(grown[scan] | _bitmap(total.where(F.col("count") >= least), filter_bits))
        scan += 1

    # Each task that read the texts has written one file a shard.
    parts = -(-len(words.inputFiles()) // shards)
    named = in_longer_tasks(texts, parts).mapInArrow(_count_named(grown[-1], longest), _NAMED)
    counts = named.groupBy("lang", "phrase", "words").agg(F.sum("count").alias("count"))
    counts.where((F.col("count") >= least) | (F.col("words") == 0)).write.parquet(f"{path}/frequent")
    return spark.read.parquet(f"{path}/frequent")


def _bitmap(phrases: DataFrame, filter_bits: int) -> np.ndarray:
    """The bits of some phrases; parts of a fixed number reach the driver, however many phrases there are."""
    bits = np.zeros(1 << filter_bits - 3, np.uint8)
    slot = F.shiftrightunsigned("hash", 64 - filter_bits)
    parts = phrases.groupBy(F.shiftright(slot, PART_BITS).alias("part")).agg(
        F.bitmap_construct_agg(slot.bitwiseAND(F.lit((1 << PART_BITS) - 1))).alias("bits")
    )
    for row in parts.collect():
        start = row.part << PART_BITS - 3
        bits[start : start + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bits


def collocations(
    docs: DataFrame, least: int = 100, top: int = 2000, longest: int = 5, cover: int = 100, shards: int = 3,
    group_col: str = "lang", text_col: str = "text",
) -> DataFrame:
    """Each language's phrases whose words stand together far more often than their parts would by chance.

    A phrase of 2 to ``longest`` words that occurs ``a`` times, at least
    ``least``, is cut in two where its parts, ``l`` and ``r`` times frequent,
    explain it best: its score is ``floor(1000 * a * n / (l * r))``, ``n`` being
    the language's words.  A phrase is left out if a longer one around it has at least
    ``cover`` percent of its occurrences.  Returns the first ``top`` of each
    language by score: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``,
    ``n`` and ``score``.

    A null language is named ``und``; null and empty texts have no words; copies
    count each time; other columns are not read; an empty table gives no rows.
    """
    counts = frequent_phrases(docs, least, longest, shards, group_col, text_col)
    totals = counts.where("words = 0").select("lang", F.col("count").alias("n"))
    single = counts.where("words > 0").select("lang", "phrase", "count")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("count").alias("a"), F.split("phrase", " ").alias("w"))

    inner = F.expr("""flatten(transform(sequence(2, words - 1), m ->
        transform(sequence(1, words - m + 1), i -> array_join(slice(w, i, m), ' '))))""")
    around = phrases.where("words > 2").select("lang", F.explode(inner).alias("phrase"), F.col("a").alias("_longer")).groupBy(
        "lang", "phrase").agg(F.max("_longer").alias("_longer"))
    kept = phrases.join(around, ["lang", "phrase"], "left").where(F.col("_longer").isNull() | (100 * F.col("_longer") < cover * F.col("a")))

    cuts = kept.select("lang", "phrase", "a", "w", "words", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(w, 1, k), ' ')").alias("first"),
        F.expr("array_join(slice(w, k + 1, words - k), ' ')").alias("rest"),
    )
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(single.select("lang", F.col("phrase").alias(part), F.col("count").alias(name)), ["lang", part])
    score = F.expr("cast(a as decimal(15)) * cast(n as decimal(16)) * 1000BD div (cast(l as decimal(15)) * cast(r as decimal(15)))")
    best = cuts.join(totals, "lang").withColumn("score", score).groupBy("lang", "phrase").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"), F.first("a").alias("a"), F.first("n").alias("n")
    ).select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

    # One language may hold most phrases, so each of its parts sends only its own first ones on.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = top_per_group(best.withColumn("_part", F.pmod(F.hash("phrase"), F.lit(64))), ["lang", "_part"], order, top).drop("_part")
    ranked = top_per_group(parts, ["lang"], order, top, rank_col="rank")
    return ranked.select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
