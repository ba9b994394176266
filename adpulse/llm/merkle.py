"""A Merkle manifest of a corpus: one root for all documents, and a proof for each.

Every document is a leaf of its source's tree, in order of its id; the roots of
the sources are the leaves of one more tree.  No sort of the documents finds a
leaf's place.  Each source keeps its ids as compressed bitmaps: one bit per id,
in blocks of 32,768, and only the blocks that hold any.  A directory of bit
counts says how many ids come before each block, so a leaf's place is the
directory's entry plus the bits before its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from adpulse.operators.numbering import dense_number
from adpulse.runtime import checkpoint_dir

#: Nodes that are hashed together into one.
FANOUT = 16
#: Ids in one bitmap, as a power of two; blocks counted together in one node of the directory.
BLOCK_BITS, DIRECTORY_BITS = 15, 8
#: 32-bit parts of a digest, which add up without overflow.
_PARTS = 8


def digest(*values: Column) -> Column:
    """SHA-256 of the values in a row, each as its byte count, a colon and its text, or ``-`` if it is null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _same(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on equal keys, nulls being equal; the keys of ``left`` stay."""
    renamed = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    condition = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    return left.join(renamed, condition, how).drop(*[f"_{k}" for k in keys])


def count_before(blocks: DataFrame, group: str, levels: int) -> DataFrame:
    """Add ``before``: how many ids of its group lie in smaller blocks.

    Blocks hang below directory nodes of 256 each, and those below nodes of
    their own, so no step orders more than 256 rows together.
    """
    within = Window.partitionBy(group, "_up").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    placed = blocks.withColumn("_up", F.shiftright("block", DIRECTORY_BITS)).withColumn(
        "before", F.coalesce(F.sum("ids").over(within), F.lit(0))
    )
    if levels > 1:
        above = blocks.groupBy(group, F.shiftright("block", DIRECTORY_BITS).alias("block")).agg(F.sum("ids").alias("ids"))
        base = count_before(above, group, levels - 1).select(group, F.col("block").alias("_up"), F.col("before").alias("_base"))
        placed = _same(placed, base, [group, "_up"]).withColumn("before", F.col("before") + F.col("_base")).drop("_base")
    return placed.drop("_up")


def rank_ids(rows: DataFrame, group: str, id_col: str) -> tuple[DataFrame, bool]:
    """Add ``place``, the number of smaller ids in the row's group, and ``n``, the number of ids there.

    Also says whether any id occurs more than once in a group; such rows share a place.
    """
    # Blocks are numbered from that of the smallest possible id, so that no number is negative.
    keyed = rows.withColumn("block", F.shiftright(id_col, BLOCK_BITS) + (1 << 63 - BLOCK_BITS)).withColumn(
        "_bit", F.col(id_col).bitwiseAND(F.lit((1 << BLOCK_BITS) - 1)).cast("int")
    )
    bitmaps = keyed.groupBy(group, "block").agg(
        F.bitmap_construct_agg("_bit").alias("bits"), F.count("*").alias("rows")
    ).withColumn("ids", F.bitmap_count("bits")).checkpoint()
    seen = bitmaps.agg(F.min("block"), F.max("block"), F.sum("rows") > F.sum("ids")).first()
    low, high, levels = seen[0] or 0, seen[1] or 0, 1
    while low >> DIRECTORY_BITS * levels != high >> DIRECTORY_BITS * levels:
        levels += 1
    totals = bitmaps.groupBy(group).agg(F.sum("ids").alias("n"))
    directory = _same(count_before(bitmaps.select(group, "block", "ids", "bits"), group, levels), totals, [group]).drop("ids")
    byte = F.shiftright("_bit", 3)
    own = F.conv(F.hex(F.substring("bits", byte + 1, F.lit(1))), 16, 10).cast("int")
    smaller = F.expr("shiftleft(1, _bit & 7) - 1")
    rank = F.bitmap_count(F.substring("bits", F.lit(1), byte)) + F.bit_count(own.bitwiseAND(smaller))
    placed = _same(keyed, directory, [group, "block"]).withColumn("place", F.col("before") + rank)
    return placed.select(*rows.columns, "place", "n"), bool(seen[2])


def _parts(node: str) -> list[Column]:
    return [F.conv(F.substring(node, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(_PARTS)]


def _shared_places(placed: DataFrame, group: str) -> DataFrame:
    """Give rows that share a place one node: the hash of their count and the sums of their digests' parts.

    The sums do not depend on any order, so many rows can share a place without being gathered.
    """
    sums = [F.sum(part).alias(f"_s{i}") for i, part in enumerate(_parts("leaf"))]
    shared = placed.groupBy(group, "place").agg(F.count("*").alias("_rows"), *sums).where("_rows > 1")
    both = _same(placed, shared, [group, "place"], "left")

    def node(leaf: str) -> Column:
        changed = [F.col(f"_s{i}") - old + new for i, (old, new) in enumerate(zip(_parts("leaf"), _parts(leaf)))]
        return F.when(F.col("_rows") > 1, F.sha2(F.concat_ws(",", "_rows", *changed), 256)).otherwise(F.col(leaf))

    columns = [group, "place", "n", "doc_id", "leaf"]
    return both.select(*columns, node("leaf").alias("node"), node("altered").alias("altered"))


def _run(place: str) -> Column:
    return F.expr(f"{place} div {FANOUT}")


def climb(nodes: DataFrame, group: str, most: int) -> tuple[DataFrame, list[DataFrame]]:
    """Reduce each group's nodes (``place``, ``node``, and their count ``n``) to one, level by level.

    ``most`` is the largest count.  Returns the last node of each group, and for
    every level the runs of ``FANOUT`` nodes with their nodes by slot.
    """
    levels, last = [], nodes.select(group, "place", "node", "n")
    while not levels or most > 1:
        slot = F.struct(F.col("place") % FANOUT, F.col("node").alias("node"))
        runs = last.groupBy(group, _run("place").alias("run")).agg(
            F.max("n").alias("n"), F.array_sort(F.collect_set(slot)).alias("slots")
        )
        runs = runs.select(group, "run", "n", F.col("slots.node").alias("slots")).checkpoint()
        levels.append(runs)
        # A group that is down to one node is done; its node passes through the levels that others still need.
        node = F.when(F.col("n") > 1, F.sha2(F.array_join("slots", ""), 256)).otherwise(F.col("slots")[0])
        last = runs.select(group, F.col("run").alias("place"), node.alias("node"), F.expr(f"(n + {FANOUT - 1}) div {FANOUT}").alias("n"))
        most = -(-most // FANOUT)
    return last.select(group, "node"), levels


def way_up(place: str) -> Column:
    """The steps from the node at ``place`` of a run: its neighbours left and right, then the run's own steps.

    A group of one node has no step of its own.
    """
    slot = (F.col(place) % FANOUT).cast("int")
    left = F.array_join(F.slice("slots", F.lit(1), slot), "").alias("left")
    right = F.array_join(F.slice("slots", slot + 2, F.lit(FANOUT)), "").alias("right")
    return F.when(F.col("n") > 1, F.concat(F.array(F.struct(left, right)), "steps")).otherwise(F.col("steps"))


def descend(levels: list[DataFrame], group: str, top: DataFrame) -> DataFrame:
    """Carry the steps of ``top`` (one row per group) down to the runs of the lowest level, adding those of each level."""
    runs = _same(levels[-1], top, [group])
    for below in reversed(levels[:-1]):
        above = runs.withColumnsRenamed({"run": "up"}).select(group, "up", "n", "slots", "steps", *top.drop(group, "steps").columns)
        lower = below.select(group, F.col("run").alias("_lower"), F.col("n").alias("_n"), F.col("slots").alias("_nodes"), _run("run").alias("up"))
        joined = _same(lower, above, [group, "up"]).withColumn("steps", way_up("_lower")).drop("up", "n", "slots")
        runs = joined.withColumnsRenamed({"_lower": "run", "_n": "n", "_nodes": "slots"})
    return runs


def fold(node: Column, steps: Column) -> Column:
    """The root that a node gives with the neighbours along its way."""
    return F.aggregate(steps, node, lambda below, step: F.sha2(F.concat(step["left"], below, step["right"]), 256))


def manifest(
    docs: DataFrame, received: dict[str, Column] | None = None, group: str = "source", id_col: str = "doc_id",
    columns: tuple[str, ...] = ("doc_id", "source", "lang", "n_chars", "text"),
) -> DataFrame:
    """Hash all documents to one root and check a received copy of each against it.

    ``received`` gives the values of columns as they arrived, where they may
    differ.  Returns per row: ``doc_id``, ``leaf``, ``subroot`` (of its group),
    ``root``, ``proof_sha256`` (of all neighbours on its way up),
    ``folded_root`` (from the received values) and ``verified``.

    Null columns have a mark of their own in the hash; a null id counts as the
    smallest, a null group comes first.  Rows that share group and id share one
    place, whose node covers them all.  Other columns are not read, and an empty
    table gives no rows.
    """
    checkpoint_dir(docs.sparkSession)
    values = {c: F.col(c) for c in columns}
    leaves = docs.select(
        F.col(group).alias("group"), F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(1 << 63))).alias("id"),
        digest(*values.values()).alias("leaf"), digest(*(values | (received or {})).values()).alias("altered"),
    ).checkpoint()
    placed, repeated = rank_ids(leaves, "group", "id")
    placed = (_shared_places(placed, "group") if repeated else placed.withColumn("node", F.col("leaf"))).drop("id").checkpoint()

    subroots, levels = climb(placed, "group", placed.agg(F.max("n")).first()[0] or 0)
    groups = dense_number(subroots, ["group"], "place", start=0).withColumn("all", F.lit(0))
    count = groups.count()
    root, upper = climb(groups.withColumn("n", F.lit(count).cast("bigint")), "all", count)
    whole = root.select("all", F.col("node").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("steps"))
    tops = _same(groups.select("group", "place", F.col("node").alias("subroot"), "all", _run("place").alias("run")),
                 descend(upper, "all", whole), ["all", "run"])
    tops = tops.select("group", "subroot", "root", way_up("place").alias("steps"))

    ways = descend(levels, "group", tops).drop("n")
    rows = _same(placed.withColumn("run", _run("place")), ways, ["group", "run"]).withColumn("steps", way_up("place"))
    neighbours = F.array_join(F.transform("steps", lambda step: F.concat(step["left"], step["right"])), "")
    return rows.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(neighbours, 256).alias("proof_sha256"),
        fold(F.col("altered"), F.col("steps")).alias("folded_root"),
    ).withColumn("verified", F.col("folded_root") == F.col("root"))
