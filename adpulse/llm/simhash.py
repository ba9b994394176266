"""Near-duplicate texts by SimHash fingerprints and a self-join of binary tries."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adpulse.llm.components import connected_components
from adpulse.runtime import checkpoint_dir

#: Fingerprints that one task compares with each other; larger trie nodes are cut into pairs of parts.
NODE_ROWS = 20_000


def text_fingerprint(text: str, shingle: int) -> int:
    """SimHash of the text's word shingles: a bit is 1 if set in over half of their XXH64 values."""
    from xxhash import xxh64_intdigest

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    counts, total = np.zeros(64, np.int64), max(1, len(words) - shingle + 1)
    for start in range(0, total, 100_000):
        part = words[start : min(start + 100_000, total) + shingle - 1]
        shingles = map(b" ".join, zip(*(part[k:] for k in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """Return ``(doc_id, fp)``, the 64-bit fingerprint of each whole text; a text without words has 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [text_fingerprint(x.as_py() or "", shingle) for x in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "fp": pa.array(found, pa.int64())})

    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, "doc_id bigint, fp bigint")


def trie_links(left: np.ndarray, right: np.ndarray, budget: int, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield positions of fingerprints in two sorted arrays that differ in at most ``budget`` bits.

    A sorted array is a binary trie: a node is a range with a common prefix.
    Pairs of nodes descend together, one bit at a time; a pair in different
    branches has one more differing bit, and is dropped when the budget is
    exceeded.  Small pairs are compared directly.  ``same`` joins an array with itself.
    """
    stack = [(np.array([[0, len(left), 0, len(right), 0]]), 63)]
    while stack:
        nodes, bit = stack.pop()
        small = (nodes[:, 1] - nodes[:, 0]) * (nodes[:, 3] - nodes[:, 2]) <= 16
        if bit < 0:
            small[:] = True
        for a0, a1, b0, b1, _ in [nodes[small].T] if small.any() else []:
            width = b1 - b0
            size = (a1 - a0) * width
            for part in np.array_split(np.arange(len(size)), max(1, int(size.sum() // 4_000_000))):
                n = size[part]
                at = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                w = np.repeat(width[part], n)
                i, j = np.repeat(a0[part], n) + at // w, np.repeat(b0[part], n) + at % w
                near = np.bitwise_count(left[i] ^ right[j]) <= budget
                if same:
                    near &= i < j
                yield i[near], j[near]
        nodes = nodes[~small]
        if not len(nodes):
            continue
        a0, a1, b0, b1, spent = nodes.T
        mask = np.uint64(1 << bit)
        above = np.uint64((2**64 - 1) ^ (2 ** (bit + 1) - 1))
        am = np.clip(np.searchsorted(left, (left[a0] & above) | mask), a0, a1)
        bm = np.clip(np.searchsorted(right, (right[b0] & above) | mask), b0, b1)
        branches = [(a0, am, b0, bm, spent), (am, a1, bm, b1, spent), (a0, am, bm, b1, spent + 1)]
        crossed = (am, a1, b0, bm, spent + 1)
        if same:  # a node with itself: the second crossing repeats the first
            other = a0 != b0
            branches.append(tuple(x[other] for x in crossed))
        else:
            branches.append(crossed)
        nodes = np.concatenate([np.stack(x, axis=1) for x in branches])
        nodes = nodes[(nodes[:, 4] <= budget) & (nodes[:, 1] > nodes[:, 0]) & (nodes[:, 3] > nodes[:, 2])]
        stack += [(part, bit - 1) for part in np.array_split(nodes, max(1, len(nodes) // 500_000))]


class Forest:
    """Components of a small set of positions; each set of links is merged by hanging larger roots on smaller."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def merge(self, i: np.ndarray, j: np.ndarray) -> None:
        while True:
            a, b = self.root[i], self.root[j]
            open_links = a != b
            if not open_links.any():
                return
            i, j, a, b = i[open_links], j[open_links], a[open_links], b[open_links]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while not np.array_equal(self.root, up := self.root[self.root]):
                self.root = up


def _join_node(node: np.ndarray, part: np.ndarray, turn: int, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links of one trie node's fingerprints, whose upper bits were rotated down by ``turn``."""
    order = np.argsort(node)
    node, part = node[order], part[order]
    forest = Forest(len(node))
    first, second = np.flatnonzero(part == part.min()), np.flatnonzero(part == part.max())
    if len(first) == len(node):
        found = trie_links(node, node, budget, True)
    else:
        found = trie_links(node[first], node[second], budget, False)
        found = ((first[i], second[j]) for i, j in found)
    for i, j in found:
        forest.merge(i, j)
    child = np.flatnonzero(forest.root != np.arange(len(node)))
    turned = np.uint64(turn), np.uint64((64 - turn) % 64)
    whole = (node >> turned[0]) | (node << turned[1]) if turn else node
    return whole[child].view(np.int64), whole[forest.root[child]].view(np.int64)


def near_links(distinct: DataFrame, budget: int) -> DataFrame:
    """Links ``(a, b)`` that join all distinct fingerprints ``fp`` within ``budget`` bits into components.

    Of ``budget + 1`` bit blocks, two such fingerprints share at least one
    whole.  So the trie is built once per block with that block on top; its
    nodes below the block are joined with themselves, each in one task.  A node
    of over ``NODE_ROWS`` fingerprints is cut into parts, and every pair of
    parts is a task.  A task returns a spanning forest of its links, never all pairs.
    """
    blocks = budget + 1
    edges = [64 * k // blocks for k in range(blocks + 1)]
    turns = F.array(*[
        F.struct(
            F.lit(edges[k]).alias("turn"),
            # The block moves to the top: rotate the fingerprint left by its start.
            (F.shiftleft("fp", edges[k]).bitwiseOR(F.shiftrightunsigned("fp", 64 - edges[k])) if k else F.col("fp")).alias("value"),
            F.shiftrightunsigned(F.shiftleft("fp", edges[k]), 64 - (edges[k + 1] - edges[k])).alias("block"),
        )
        for k in range(blocks)
    ])
    nodes = distinct.select(F.explode(turns).alias("n")).select("n.*")
    large = nodes.groupBy("turn", "block").count().where(F.col("count") > NODE_ROWS)
    large = large.select("turn", "block", F.ceil(F.col("count") / NODE_ROWS * 2).cast("int").alias("parts"))
    cut = nodes.join(large, ["turn", "block"], "left").withColumn("part", F.pmod(F.xxhash64("value"), F.coalesce("parts", F.lit(1))))
    others = F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)
    tasks = cut.select("turn", "block", "value", "part", F.explode(others).alias("other")).select(
        "turn", "block", "value", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")
    )
    keys = ["turn", "block", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
            if not held or (batch is not None and sum(x.num_rows for x in held) < 50_000):
                continue
            rows = pa.Table.from_batches(held).combine_chunks()
            columns = [rows[c].to_numpy() for c in keys]
            new = np.any([np.diff(c) != 0 for c in columns], axis=0)
            starts = np.concatenate([[0], np.flatnonzero(new) + 1, [rows.num_rows]])
            # The last node may go on in the next batch.
            done = len(starts) - (1 if batch is None else 2)
            value, part = rows["value"].to_numpy().view(np.uint64), rows["part"].to_numpy()
            found = [
                _join_node(value[a:b], part[a:b], int(columns[0][a]), budget)
                for a, b in zip(starts[:done], starts[1 : done + 1]) if b - a > 1
            ]
            if found:
                yield pa.record_batch({"a": np.concatenate([x for x, _ in found]), "b": np.concatenate([x for _, x in found])})
            held = [] if batch is None else rows.slice(starts[done]).to_batches()

    n = distinct.sparkSession.conf.get("spark.sql.shuffle.partitions")
    dealt = tasks.select(*keys, "value", "part").repartition(int(n), *keys).sortWithinPartitions(*keys)
    return dealt.mapInArrow(run, "a bigint, b bigint")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, budget: int = 4
) -> DataFrame:
    """Group documents whose fingerprints are joined by chains of at most ``budget`` differing bits.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hexadecimal
    digits) and ``component_id``, the smallest id of the group.  Texts without
    words, null ones included, have fingerprint zero and are linked like any
    other.  A row without an id gets its group's id too, null if none has one.
    Other columns are not read; an empty table gives an empty result.
    """
    checkpoint_dir(docs.sparkSession)
    rows = fingerprints(docs, id_col, text_col, shingle).checkpoint()
    distinct = rows.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(distinct, budget), "a", "b")
    members = distinct.join(roots, F.col("fp") == F.col("node")).select("fp", "root", "first_id")
    groups = members.join(members.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    labels = distinct.join(groups.select("fp", "component_id"), "fp", "left").select(
        "fp", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return rows.join(labels, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, budget: int = 4
) -> DataFrame:
    """Return ``docs``, all columns, with the smallest id of each group only; rows without an id stay."""
    gone = near_duplicates(docs, id_col, text_col, shingle, budget).where("doc_id <> component_id").select(F.col("doc_id").alias("_gone"))
    return docs.join(gone.distinct(), F.col(id_col) == F.col("_gone"), "left_anti")
