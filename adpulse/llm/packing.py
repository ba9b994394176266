"""Packing of token pieces into training windows of near-equal fill by multiway differencing."""

from __future__ import annotations

from heapq import heapify, heappop, heapreplace
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adpulse.llm.bpe import encode
from adpulse.runtime import checkpoint_dir

#: Windows filled together by one task.
GROUP_WINDOWS = 128


def differencing(sizes: list[int], windows: int) -> tuple[np.ndarray, np.ndarray]:
    """Split items into ``windows`` sets of near-equal sums (Karmarkar and Karp's differencing, many ways).

    Every item starts as a partial partition of its own.  The two partitions
    whose sets differ most are merged again and again, the fullest sets of one
    with the emptiest of the other, so that their imbalances cancel.  Returns
    the set of each item and the sum of each set.
    """
    # A set is a tree whose leaves are items 1, 2, ...; 0 is the empty set.
    first, second = [np.zeros(len(sizes) + 1, np.int64)], [np.zeros(len(sizes) + 1, np.int64)]
    trees, heap = len(sizes) + 1, []
    for i, size in enumerate(sizes, 1):
        sums, sets = np.zeros(windows, np.int64), np.zeros(windows, np.int64)
        sums[0], sets[0] = size, i
        heap.append((-size if windows > 1 else 0, i, sums, sets))
    heapify(heap)
    order = len(heap)
    while len(heap) > 1:
        _, _, a, in_a = heappop(heap)
        _, _, b, in_b = heap[0]
        sums, in_b = a + b[::-1], in_b[::-1]
        both = np.flatnonzero((in_a > 0) & (in_b > 0))
        sets = in_a + in_b
        if len(both):
            first.append(in_a[both])
            second.append(in_b[both])
            sets[both] = np.arange(trees, trees + len(both))
            trees += len(both)
        places = np.argsort(-sums, kind="stable")
        sums, order = sums[places], order + 1
        heapreplace(heap, (int(sums[-1] - sums[0]), order, sums, sets[places]))
    owner = np.zeros(trees, np.int64)
    if heap:
        owner[heap[0][3]] = np.arange(windows)
        # Later trees hold earlier ones, so one pass from the last merge back names every item's set.
        for a, b in zip(reversed(first[1:]), reversed(second[1:])):
            trees -= len(a)
            owner[a] = owner[b] = owner[trees : trees + len(a)]
    return owner[1 : len(sizes) + 1], heap[0][2] if heap else np.zeros(windows, np.int64)


def fill_windows(sizes: list[int], capacity: int) -> np.ndarray:
    """The window of each item: the fewest near-equal windows, by differencing, of which none exceeds ``capacity``.

    No item may be larger than the capacity.  The count starts at the lowest
    possible and rises while some window is too full.
    """
    windows = max(1, -(-sum(sizes) // capacity))
    while True:
        window, sums = differencing(sizes, windows)
        if sums.max() <= capacity:
            return window
        windows += max(1, windows // 200)


def cut_pieces(capacity: int, longest: int, end_id: int):
    """A consumer of encoded batches: cut each document's ids and its end mark into pieces with their checksums."""

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, offsets = batch["ids"].flatten().to_numpy(), batch["ids"].offsets.to_numpy()
        offsets = offsets - offsets[0]
        rows = []
        for doc, a, b in zip(batch["doc_id"].to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
            whole = np.append(ids[a:b], end_id).astype("<u4")
            start = 0
            while start < len(whole):
                left = len(whole) - start
                size = capacity if left >= capacity else min(left, longest)
                rows.append((doc, start, size, crc32(whole[start : start + size]), len(whole)))
                start += size
        columns = list(zip(*rows)) or [()] * 5
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=PIECE_COLUMNS)

    return run


PIECE_COLUMNS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]


def _fill_group(capacity: int):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        sizes = table["length"].to_numpy()
        window = fill_windows(sizes.tolist(), capacity)
        order = np.argsort(window, kind="stable")
        ends = np.cumsum(sizes[order])
        firsts = np.searchsorted(window[order], window[order])
        offset = np.empty_like(sizes)
        offset[order] = ends - sizes[order] - np.append(0, ends)[firsts]
        group = table["group"].to_numpy() << 20
        return table.select(PIECE_COLUMNS).append_column("sequence_id", pa.array(group + window)).append_column(
            "offset", pa.array(offset)
        )

    return run


def pack(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 4096,
    longest: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Pack every document's ids, and an end mark after each, into windows of at most ``capacity`` ids.

    A document gives up full windows while it can; the rest is cut into pieces
    of at most ``longest`` ids, which differencing spreads over the windows of
    a group of bounded size.  Returns per piece: ``doc_id``, ``start`` (ids of
    its document before it), ``length``, ``ids_crc32`` (little-endian 32-bit
    ids), ``doc_tokens``, ``sequence_id`` and ``offset`` (place in the window,
    without gaps).  A null or empty text has its end mark only; an empty table
    gives no pieces; rows with a repeated or null id are packed each for itself.
    """
    checkpoint_dir(docs.sparkSession)
    pieces = encode(
        docs, tokenizer, id_col, text_col, consume=cut_pieces(capacity, longest, end_id),
        schema=", ".join(f"{c} bigint" for c in PIECE_COLUMNS),
    ).checkpoint()
    tokens = pieces.where(F.col("length") < capacity).agg(F.sum("length")).first()[0] or 0
    groups = tokens // (capacity * GROUP_WINDOWS) + 1
    full = pieces.where(F.col("length") == capacity)
    full = full.select("*", (-F.monotonically_increasing_id() - 1).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    rest = pieces.where(F.col("length") < capacity).withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups))
    )
    schema = ", ".join(f"{c} bigint" for c in [*PIECE_COLUMNS, "sequence_id", "offset"])
    return full.unionByName(rest.groupBy("group").applyInArrow(_fill_group(capacity), schema))
