"""Near-duplicate vectors through hierarchical navigable small-world graphs, one per shard."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from adpulse.llm.components import connected_components
from adpulse.llm.simhash import Forest
from adpulse.runtime import checkpoint_dir

#: Neighbours kept per node; every upper layer has a sixteenth of the nodes of the one below.
DEGREE, THINNING = 16, 16
#: Vectors in one shard's graph at most, and shards at least.
SHARD_ROWS, LEAST_SHARDS = 50_000, 6
#: Share of its true links that each audited query must find before a beam is wide enough.
AUDIT_RECALL, AUDIT_QUERIES = 0.995, 64
#: Wider beams cost more than comparing with every node.
WIDEST_BEAM = 256


def beam_search(x: np.ndarray, graph: np.ndarray, queries: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``width`` nodes nearest to each query that a best-first walk from ``entry`` finds, and their cosines.

    All queries step together.  A beam holds node numbers, -1 where empty.
    """
    count = len(queries)
    beam = np.full((count, width), -1, np.int64)
    near = np.full((count, width), -np.inf, np.float32)
    beam[:, 0] = entry
    near[:, 0] = np.einsum("bd,bd->b", queries, x[entry])
    walked = np.zeros((count, width), bool)
    live = np.arange(count)
    while len(live):
        b, s, w = beam[live], near[live], walked[live]
        open_near = np.where(w | (b < 0), -np.inf, s)
        steps = min(4, width)
        pick = np.argpartition(-open_near, steps - 1, axis=1)[:, :steps]
        rows = np.arange(len(live))[:, None]
        go = np.isfinite(open_near[rows, pick])
        w[rows, pick] = True
        around = np.where(go[:, :, None], graph[np.maximum(b[rows, pick], 0)], -1).reshape(len(live), -1)
        around.sort(axis=1)
        around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
        around[(around[:, :, None] == b[:, None, :]).any(2)] = -1
        found = np.matmul(x[np.maximum(around, 0)], queries[live][:, :, None])[:, :, 0]
        found[around < 0] = -np.inf
        every, scores = np.concatenate([b, around], 1), np.concatenate([s, found], 1)
        best = np.argpartition(-scores, width - 1, axis=1)[:, :width]
        beam[live], near[live] = every[rows, best], scores[rows, best]
        walked[live] = np.concatenate([w, np.zeros(around.shape, bool)], 1)[rows, best]
        live = live[(~walked[live] & (beam[live] >= 0) & np.isfinite(near[live])).any(1)]
    return beam, near


def _choose(x: np.ndarray, node: np.ndarray, options: np.ndarray, near: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` neighbours per node, nearest first, preferring those not closer to a chosen one."""
    order = np.argsort(-near, axis=1)
    options, near = np.take_along_axis(options, order, 1), np.take_along_axis(near, order, 1)
    points = x[np.maximum(options, 0)]
    between = np.matmul(points, points.transpose(0, 2, 1))
    usable = (options >= 0) & np.isfinite(near) & (options != node[:, None])
    chosen = np.zeros(options.shape, bool)
    for k in range(options.shape[1]):
        shadowed = (chosen & (between[:, k] > near[:, k, None])).any(1)
        chosen[:, k] = usable[:, k] & ~shadowed & (chosen.sum(1) < DEGREE)
    # Free places go to the nearest of the others, so that dense groups stay connected.
    rank = np.argsort(~chosen * 2 + ~usable, axis=1, kind="stable")[:, :DEGREE]
    picked = np.where(np.take_along_axis(usable, rank, 1), np.take_along_axis(options, rank, 1), -1)
    return np.pad(picked, ((0, 0), (0, DEGREE - picked.shape[1])), constant_values=-1)


def build_layers(x: np.ndarray) -> list[np.ndarray]:
    """Neighbour tables, top layer first; a layer holds the first nodes, a sixteenth of those below it.

    Nodes are inserted in batches that double the graph: each batch searches
    the graph so far, links to what it finds and to its own members, and is linked back.
    """
    sizes = [len(x)]
    while sizes[-1] > 4 * THINNING:
        sizes.append(-(-sizes[-1] // THINNING))
    layers: list[np.ndarray] = []
    for size in reversed(sizes):
        graph = np.full((size, DEGREE), -1, np.int64)
        done = 0
        while done < size:
            new = np.arange(done, min(size, max(2 * done, 64), done + 1024))
            mates = np.matmul(x[new], x[new].T)
            np.fill_diagonal(mates, -np.inf)
            k = min(DEGREE, len(new))
            close = np.argpartition(-mates, k - 1, axis=1)[:, :k]
            options, near = new[close], np.take_along_axis(mates, close, 1)
            if done:
                found, scores = beam_search(x, graph, x[new], np.minimum(descend(x, layers, x[new]), done - 1), 2 * DEGREE)
                options, near = np.concatenate([options, found], 1), np.concatenate([near, scores], 1)
            graph[new] = _choose(x, new, options, near)
            _link_back(x, graph, new)
            done = new[-1] + 1
        layers.append(_make_findable(x, graph, layers))
    return layers


def _make_findable(x: np.ndarray, graph: np.ndarray, above: list[np.ndarray]) -> np.ndarray:
    """Add links until a search for any node ends at it or close by.

    A dense group links within itself, so a walk may end beside it.  The node
    where the walk ends then gets a link into the group, in a new column.
    """
    lost = np.arange(len(graph))
    while len(lost):
        beam, near = beam_search(x, graph, x[lost], descend(x, above, x[lost]), DEGREE)
        missed = near.max(1) < 0.95
        ends, lost = beam[np.arange(len(lost)), near.argmax(1)][missed], lost[missed]
        ends, first = np.unique(ends, return_index=True)
        column = np.full((len(graph), 1), -1)
        column[ends, 0] = lost[first]
        graph = np.concatenate([graph, column], 1) if len(lost) else graph
    return graph


def _link_back(x: np.ndarray, graph: np.ndarray, new: np.ndarray) -> None:
    """Let the neighbours of new nodes link back, choosing anew where a node's places are full."""
    source, target = np.repeat(new, DEGREE), graph[new].ravel()
    source, target = source[target >= 0], target[target >= 0]
    near = np.einsum("ed,ed->e", x[source], x[target])
    order = np.lexsort((-near, target))
    source, target = source[order], target[order]
    nodes, starts = np.unique(target, return_index=True)
    rank = np.arange(len(target)) - np.repeat(starts, np.diff(np.append(starts, len(target))))
    offers = np.full((len(nodes), DEGREE), -1, np.int64)
    first = rank < DEGREE
    offers[np.searchsorted(nodes, target[first]), rank[first]] = source[first]
    own = graph[nodes]
    offers[(offers[:, :, None] == own[:, None, :]).any(2)] = -1
    options = np.concatenate([own, offers], 1)
    near = np.matmul(x[np.maximum(options, 0)], x[nodes][:, :, None])[:, :, 0]
    graph[nodes] = _choose(x, nodes, options, np.where(options < 0, -np.inf, near))


def descend(x: np.ndarray, layers: list[np.ndarray], queries: np.ndarray) -> np.ndarray:
    """The nearest node that a narrow walk down the given layers finds for each query."""
    entry = np.zeros(len(queries), np.int64)
    for graph in layers:
        beam, near = beam_search(x, graph, queries, entry, 4)
        entry = beam[np.arange(len(queries)), near.argmax(1)]
    return entry


def both_ways(graph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The graph's links in both directions: a node's neighbours are ``targets[starts[n]:starts[n + 1]]``."""
    source, target = np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()
    source, target = source[target >= 0], target[target >= 0]
    links = np.unique(np.concatenate([source * len(graph) + target, target * len(graph) + source]))
    return np.searchsorted(links, np.arange(len(graph) + 1) * len(graph)), links % len(graph)


def near_nodes(x: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, least: float, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(query, node)`` positions with cosines of ``least`` or more: a beam search, then a walk on from all it found."""
    rows, nodes = [], []
    starts, targets = both_ways(layers[-1])
    for start in range(0, len(queries), 512):
        q = queries[start : start + 512]
        beam, near = beam_search(x, layers[-1], q, descend(x, layers[:-1], q), width)
        # A wider beam also lets the walk cross nodes a little farther away.
        margin = least - 0.002 * width
        seen = np.zeros((len(q), len(x)), bool)
        at, k = np.nonzero((near >= margin) & (near.max(1, keepdims=True) >= least))
        front = at, beam[at, k]
        seen[front] = True
        while len(front[0]):
            hit = np.einsum("ed,ed->e", q[front[0]], x[front[1]]) >= least
            rows.append(front[0][hit] + start)
            nodes.append(front[1][hit])
            count = starts[front[1] + 1] - starts[front[1]]
            a = np.repeat(front[0], count)
            n = targets[np.repeat(starts[front[1]] - np.cumsum(count) + count, count) + np.arange(len(a))]
            fresh = np.unique((a * len(x) + n)[~seen[a, n]])
            a, n = fresh // len(x), fresh % len(x)
            seen[a, n] = True
            close = np.concatenate([
                np.einsum("ed,ed->e", q[a[i : i + 200_000]], x[n[i : i + 200_000]]) >= margin for i in range(0, len(a), 200_000)
            ] or [np.zeros(0, bool)])
            front = a[close], n[close]
    return np.concatenate(rows or [np.zeros(0, int)]), np.concatenate(nodes or [np.zeros(0, int)])


def linked_queries(x: np.ndarray, queries: np.ndarray, least: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Queries that have links in the shard, and which nodes each links with, by comparing with every node.

    Takes up to ``AUDIT_QUERIES`` with few links and as many with more, so that
    large groups do not stand in for small ones.  Goes on through the queries
    until it has enough with few links.
    """
    few, more = [], []
    for start in range(0, len(queries), 128):
        links = queries[start : start + 128] @ x.T >= least
        if same:
            links[np.arange(len(links)), np.arange(start, start + len(links))] = False
        count = links.sum(1)
        for group, fits in ((few, (count > 0) & (count <= DEGREE)), (more, count > DEGREE)):
            group += [(start + k, links[k].copy()) for k in np.flatnonzero(fits)[: AUDIT_QUERIES - len(group)]]
        if len(few) == AUDIT_QUERIES:
            break
    return np.array([k for k, _ in few + more], int), np.array([row for _, row in few + more], bool).reshape(-1, len(x))


def audited_links(
    x: np.ndarray, layers: list[np.ndarray], queries: np.ndarray, least: float, same: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """``near_nodes`` with a beam so wide that every audited query finds nearly all its true links.

    ``same`` says that the queries are the shard's own nodes, whose matches with
    themselves prove nothing.  If even the widest beam loses links, all
    queries are compared with all nodes.
    """
    # Products differ in their last digits by the order of their sums.
    audited, true = linked_queries(x, queries, least + 1e-6, same)
    width = DEGREE
    while width <= WIDEST_BEAM:
        q, n = near_nodes(x, layers, queries[audited], least, width)
        found = np.zeros(true.shape, bool)
        found[q, n] = True
        if ((found & true).sum(1) >= AUDIT_RECALL * true.sum(1)).all():
            return near_nodes(x, layers, queries, least, width)
        width *= 2
    starts = range(0, len(queries), 128)
    pairs = [np.nonzero(queries[start : start + 128] @ x.T >= least) for start in starts]
    return np.concatenate([q + start for start, (q, _) in zip(starts, pairs)]), np.concatenate([n for _, n in pairs])


def _vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Node ids, copies, vectors in double precision and unit vectors in single precision."""
    full = np.frombuffer(table["vectors"][0].as_buffer(), np.float64).reshape(-1, table["dim"][0].as_py())
    full = full / np.abs(full).max(1, keepdims=True)  # keeps squares finite
    full = full / np.sqrt(np.einsum("nd,nd->n", full, full))[:, None]
    ids, copies = (np.frombuffer(table[c][0].as_buffer(), np.int64) for c in ("ids", "copies"))
    return ids, copies, full, full.astype(np.float32)


def _build(table: pa.Table) -> pa.Table:
    """Turn the vectors of a shard into one row with its graph."""
    # Random order makes the upper layers a fair sample.
    table = table.sort_by("place")
    vectors = np.stack(table["vector"].to_numpy()).astype(np.float64)
    row = {
        "dim": table["dim"][:1], "shard": table["shard"][:1], "ids": pa.array([table["node"].to_numpy().tobytes()], pa.binary()),
        "copies": pa.array([table["copies"].to_numpy().tobytes()], pa.binary()), "vectors": pa.array([vectors.tobytes()], pa.binary()),
    }
    layers = build_layers(_vectors(pa.table(row))[3])
    return pa.table(row | {
        "layers": pa.array([[x.astype(np.int32).tobytes() for x in layers]], pa.list_(pa.binary())),
        "widths": pa.array([[x.shape[1] for x in layers]], pa.list_(pa.int32())),
    })


def _compare(least: float):
    def run(graph: pa.Table, asked: pa.Table) -> pa.Table:
        ids, copies, full, x = _vectors(graph)
        layers = [
            np.frombuffer(b, np.int32).reshape(-1, width).astype(np.int64)
            for b, width in zip(graph["layers"][0].as_py(), graph["widths"][0].as_py())
        ]
        own, _, own_full, queries = _vectors(asked)
        q, n = audited_links(x, layers, queries, least - 1e-5, np.array_equal(own, ids))
        true = np.concatenate([
            np.einsum("ed,ed->e", own_full[q[i : i + 100_000]], full[n[i : i + 100_000]]) >= least for i in range(0, len(q), 100_000)
        ] or [np.zeros(0, bool)])
        q, n = q[true], n[true]
        other = own[q] != ids[n]
        q, n = q[other], n[other]
        links = np.bincount(q, copies[n], len(own)).astype(np.int64)
        every, places = np.unique(np.concatenate([own, ids]), return_inverse=True)
        forest = Forest(len(every))
        forest.merge(places[q], places[len(own) + n])
        child = np.flatnonzero(forest.root != np.arange(len(every)))
        linked = np.flatnonzero(links)
        return pa.table({
            "a": np.concatenate([own[linked], every[child]]), "b": np.concatenate([own[linked], every[forest.root[child]]]),
            "links": np.concatenate([links[linked], np.zeros(len(child), np.int64)]),
        })

    return run


def near_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", least: float = 0.9, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """Link vectors whose cosine, in double precision, is ``least`` or more, and union them into components.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (whether
    that is the row's own).  Equal vectors are searched for once and counted
    each.  A vector that is null, empty, zero or has a null or non-finite
    component links with nothing, nor do vectors of different lengths or rows
    without an id.  Other columns are not read.

    Every vector queries the graph of every shard, so the work is the number of
    vectors times that of shards; a shard holds up to ``shard_rows`` vectors.
    """
    checkpoint_dir(rows.sparkSession)
    vector = F.col(vector_col).cast("array<double>")
    rows = rows.select(F.col(id_col).alias("vec_id"), vector.alias("vector"))
    sound = F.col("vec_id").isNotNull() & F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    sound &= F.exists("vector", lambda v: v != 0)
    linkable = rows.where(sound)
    distinct = linkable.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).checkpoint()
    shards = max(LEAST_SHARDS, -(-distinct.count() // shard_rows))
    dealt = distinct.select(
        F.size("vector").alias("dim"), F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"),
        F.hash("node").alias("place"), "node", "copies", "vector",
    )
    graphs = dealt.groupBy("dim", "shard").applyInArrow(
        _build, "dim int, shard int, ids binary, copies binary, vectors binary, layers array<binary>, widths array<int>"
    ).checkpoint()
    every = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    asked = graphs.select("dim", every.alias("index"), F.col("shard").alias("query"), "ids", "copies", "vectors")
    asked = asked.toDF(*asked.columns)
    index = graphs.select("dim", F.col("shard").alias("index"), "ids", "copies", "vectors", "layers", "widths")
    blocks = graphs.select("dim", F.col("shard").alias("query"))
    index = index.join(blocks, "dim")
    found = (
        index.groupBy("dim", "index", "query").cogroup(asked.groupBy("dim", "index", "query"))
        .applyInArrow(_both_present(_compare(least)), "a bigint, b bigint, links bigint").checkpoint()
    )
    counts = found.where("links > 0").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    roots = connected_components(found.where("links = 0"), "a", "b").select("node", "root")
    labels = distinct.join(counts, "node", "left").join(roots, "node", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("component_id")
    )
    joined = linkable.join(labels, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(sound, F.lit(False))).select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.unionByName(alone).select("*", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _both_present(compare):
    def run(graph: pa.Table, asked: pa.Table) -> pa.Table:
        if graph.num_rows and asked.num_rows:
            return compare(graph, asked)
        return pa.table({c: pa.array([], pa.int64()) for c in ("a", "b", "links")})

    return run
