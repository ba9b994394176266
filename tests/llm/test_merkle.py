"""The corpus manifest against a plain tree, on made-up rows with ids far apart."""

import hashlib

import pytest
from pyspark.sql import functions as F

from adpulse.llm import merkle

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, place int, node string"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def rows_of(spark, rows):
    return spark.createDataFrame([(*r, 1, "clash") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    sizes = {None: 3, "a": 1, "b": 17, "é": 300, **{f"s{i}": 2 for i in range(14)}}
    # Made up: ids near and far, below zero and as large as they get.
    ids = lambda n: sorted({*range(n - 2), -(1 << 40), (1 << 63) - 1}) if n > 2 else range(n)
    return [(i, source, None if i % 3 else "en", i % 7, f"Text {i} Ü" if i % 5 else None) for source, n in sizes.items() for i in ids(n)]


def test_manifest_equals_a_plain_tree(spark, rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    kept = {s: sorted(r for r in rows if r[1] == s) if s else sorted((r for r in rows if r[1] is None), key=lambda r: r[0]) for s in sources}
    trees = {s: tree([leaf(r) for r in kept[s]]) for s in sources}
    top = tree([trees[s][-1][0] for s in sources])
    want = set()
    for k, source in enumerate(sources):
        for i, row in enumerate(kept[source]):
            changed = row[2] is None and row[4] is not None
            node, others = leaf((*row[:4], row[4].upper())) if changed else leaf(row), []
            for levels, at in ((trees[source], i), (top, k)):
                for level in levels[:-1]:
                    first = at // 16 * 16
                    left, right = level[first:at], level[at + 1 : first + 16]
                    node, others, at = digest(*left, node, *right), [*others, *left, *right], at // 16
            want.add((row[0], leaf(row), trees[source][-1][0], top[-1][0], digest(*others), node, node == top[-1][0]))
    received = {"text": F.when(F.col("lang").isNull(), F.upper("text")).otherwise(F.col("text"))}
    assert {tuple(r) for r in merkle.manifest(rows_of(spark, rows), received).collect()} == want


def test_rows_that_share_an_id_are_all_covered(spark, rows):
    again = [*rows, *rows[:40], (5, "é", "en", 1, "another text"), (None, "é", "en", 1, "no id")]
    whole = merkle.manifest(rows_of(spark, again)).collect()
    assert len(whole) == len(again) and all(r.verified for r in whole) and len({r.root for r in whole}) == 1
    assert merkle.manifest(rows_of(spark, again[:-2] + again[-1:])).first().root != whole[0].root
    changed = merkle.manifest(rows_of(spark, again), {"text": F.when(F.col("text") == "another text", "x").otherwise(F.col("text"))})
    assert changed.where("not verified").count() == 1


def test_no_documents(spark):
    assert merkle.manifest(rows_of(spark, [])).count() == 0
