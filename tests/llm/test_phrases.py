"""Phrase collocations against a brute-force count, on small made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from adpulse.llm import phrases


def brute_force(docs, least, top, cover=100, longest=5):
    found, total, out = defaultdict(Counter), Counter(), []
    for lang, text in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower):
            words = re.findall("[^ \t]+", piece)
            total[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, count in found.items():
        some = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        hidden = {
            p[i : i + m] for p, a in some.items() for m in range(2, len(p)) for i in range(len(p) - m + 1)
            if 100 * a >= cover * some[p[i : i + m]]
        }
        rows = []
        for p in some.keys() - hidden:
            cuts = [(1000 * some[p] * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            rows.append((-score, -some[p], " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    # Made up: few words, so that phrases repeat; marks, odd blanks, capitals, nulls, and one text given often.
    words = ["Red", "fox", "été", "\x1cx", "a", "b", "c", "of", "the"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ? "]
    made = ["".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randrange(60))) for _ in range(80)]
    rows = [(rng.choice(["en", "fr", None]), x) for x in made]
    return rows + [("en", "one two three four five six")] * 9 + [(None, None), ("de", ""), ("en", " \n . "), ("en", "x " * 3000)]


def test_collocations_equal_a_brute_force_count(spark, texts, monkeypatch):
    monkeypatch.setattr(phrases, "SLICE_BYTES", 500)
    docs = spark.createDataFrame([(*x, 1) for x in texts], "lang string, text string, phrase int").repartition(3)
    got = phrases.collocations(docs, least=5, top=40, cover=60, shards=2)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(texts, 5, 40, 60)


def test_counts_are_exact_where_phrases_share_bits(spark):
    # Made up: 400 words in random order, so that many of the pairs share a bit of the smallest bitmap.
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = [("en", " ".join(rng.choices(words, k=40))) for _ in range(400)]
    pairs = Counter(pair for _, text in rows for pair in zip(text.split(), text.split()[1:]))
    got = phrases.frequent_phrases(spark.createDataFrame(rows, "lang string, text string"), 2, longest=3, shards=2, filter_bits=15)
    found = {tuple(r.phrase.split()): r["count"] for r in got.where("words = 2").collect()}
    assert found == {pair: count for pair, count in pairs.items() if count >= 2}


def test_no_texts(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string"), shards=1).count() == 0


@pytest.mark.parametrize("held_rows", [0, 3, 100])
def test_counts_of_one_task_are_added_up(held_rows):
    parts = [pa.record_batch({"lang": ["en", "en", None], "phrase": ["a b", f"c {i}", "a b"], "words": [2, 2, 2], "count": [1, 2, 3]}) for i in range(4)]
    sent = [row for batch in phrases.add_up(iter(parts), held_rows) for row in batch.to_pylist()]
    total = {}
    for row in sent:
        key = row["lang"], row["phrase"], row["words"]
        total[key] = total.get(key, 0) + row["count"]
    assert total == {("en", "a b", 2): 4, (None, "a b", 2): 12, **{("en", f"c {i}", 2): 2 for i in range(4)}}
    assert held_rows < 100 or len(sent) == len(total)


def test_the_last_count_sends_a_phrase_once_for_several_partitions(spark):
    # Made up: the same two words in each of 64 partitions.
    texts = spark.range(0, 64, 1, 64).selectExpr("'en' AS lang", "'red fox' AS text")
    grown = np.full(1 << 12, 255, np.uint8)
    sent = phrases.in_longer_tasks(texts, 64).mapInArrow(phrases._count_named(grown, 2), phrases._NAMED)
    counts = [r["count"] for r in sent.where("phrase = 'red fox'").collect()]
    cores = spark.sparkContext.defaultParallelism
    assert sum(counts) == 64
    assert cores <= len(counts) < 16 + cores
