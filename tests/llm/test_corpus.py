"""Corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import base64
import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from adpulse.llm import bpe, exact, hnsw, langid, packing, quality, queries, simhash, toxicity, urlfilter, warc

SCHEMA = "doc_id bigint, text string, lang string, source string, keep_id string, fp int"
PROSE = "the quick brown fox jumps over the lazy dog while seven wizards brew strong tea near the old river bank "
# Made up for the tests: nulls, blanks, repeats, odd white space, a marker of the tokenizer, a long text, a row without an id.
ODD = [
    (1, PROSE * 3, "en", "a"), (2, PROSE * 3, "en", "a"), (3, (PROSE * 3).replace(" ", "\t\n "), None, "a"), (4, None, None, None),
    (5, "", "en", "b"), (6, " \n", "en", "b"), (7, "It's <|endoftext|> café\x1cx $$$ 42", "fr", "b"), (8, PROSE * 900, "en", "c"),
    (None, "no id here", "en", "c"), (9, PROSE * 3 + "now", "en", "c"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(*row, "clash", 7) for row in ODD], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    return queries.word_tokenizer()


def ids_of(tokenizer):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_str(tokenizer)
    return coder, {i: coder.encode(text or "", add_special_tokens=False).ids for i, text, *_ in ODD}


def test_encoding_equals_the_library_both_ways(spark, odd, tokenizer):
    coder, want = ids_of(tokenizer)
    encoded = bpe.encode(odd, tokenizer)
    assert {r.doc_id: r.ids for r in encoded.collect()} == want
    decoded = {r.doc_id: r.text for r in bpe.decode(encoded, tokenizer).collect()}
    assert decoded == {i: coder.decode(ids, skip_special_tokens=False) for i, ids in want.items()}
    assert bpe.encode(odd.limit(0), tokenizer).count() == 0


def test_many_blocks_with_several_word_tables_encode_alike(spark, tokenizer):
    texts = [(i, f"{PROSE} number {i} of {i % 7}") for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    whole = {r.doc_id: r.ids for r in bpe.encode(docs, tokenizer).collect()}
    cut = bpe.encode(docs, tokenizer, block_bytes=4_000, span_blocks=3)
    assert {r.doc_id: r.ids for r in cut.collect()} == whole and len(whole) == 300
    # Each block is put together by a task of its own.
    tasks = cut.select(F.spark_partition_id().alias("task")).distinct().count()
    assert tasks == sum(len(text) for _, text in texts) // 4_000 + 1


def test_packing_places_every_id_once(odd, tokenizer):
    _, ids = ids_of(tokenizer)
    whole = {i: np.array([*x, 2], "<u4") for i, x in ids.items()}
    pieces = sorted(packing.pack(odd, tokenizer).collect(), key=lambda p: (p.sequence_id, p.offset))
    ends, seen = {}, {i: 0 for i in whole}
    for p in pieces:
        assert p.offset == ends.get(p.sequence_id, 0) and p.offset + p.length <= 4096
        ends[p.sequence_id] = p.offset + p.length
        assert zlib.crc32(whole[p.doc_id][p.start : p.start + p.length]) == p.ids_crc32 and p.doc_tokens == len(whole[p.doc_id])
        seen[p.doc_id] += p.length
    assert seen == {i: len(x) for i, x in whole.items()}
    assert packing.pack(odd.limit(0), tokenizer).count() == 0


def test_exact_duplicates(odd):
    text = {i: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for i, t, *_ in ODD}
    groups = {t: [i for i in text if text[i] == t] for t in text.values()}
    for r in exact.exact_duplicates(odd).collect():
        group = groups[text[r.doc_id]]
        assert r.keep_id == min((i for i in group if i is not None), default=None) and r.group_size == len(group)
        assert r.kept == (r.keep_id == r.doc_id) and r.text_sha256 == hashlib.sha256(text[r.doc_id].encode()).hexdigest()
    assert {r.doc_id for r in exact.drop_exact_duplicates(odd).collect()} == {1, 4, 6, 7, 8, 9, None}
    assert exact.exact_duplicates(odd.limit(0)).count() == 0


def test_digest_runs_travel_whole_and_are_merged_in_order(odd):
    merged = exact.merge_runs(exact.digests(odd), rounds=3)
    plan = merged._jdf.queryExecution().sparkPlan().toString()
    physical = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("HashAggregate") == 0 and physical.count("hashpartitioning(_run#") == 3 == len(
        re.findall(r"hashpartitioning\(_run#\d+, \d+\)", physical)
    )
    assert len(re.findall(r"Sort \[_run#\d+ ASC NULLS FIRST, text_sha256#", physical)) == 3


def test_trie_join_finds_every_near_pair():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**63, 40, dtype=np.uint64)
    flips = [np.uint64(sum(1 << int(b) for b in rng.choice(64, k, replace=False))) for k in rng.integers(0, 7, 400)]
    values = np.unique(np.concatenate([base, base[rng.integers(0, 40, 400)] ^ np.array(flips, np.uint64)]))
    near = np.bitwise_count(values[:, None] ^ values[None]) <= 4
    want = {(i, j) for i, j in np.argwhere(near) if i < j}
    assert {(int(i), int(j)) for a, b in simhash.trie_links(values, values, 4, True) for i, j in zip(a, b)} == want
    half = len(values) // 2
    cross = {(int(i), int(j) + half) for a, b in simhash.trie_links(values[:half], values[half:], 4, False) for i, j in zip(a, b)}
    assert cross == {(i, j) for i, j in want if i < half <= j}


def test_near_duplicates_with_odd_rows(odd, monkeypatch):
    whole = {r.doc_id: r for r in simhash.near_duplicates(odd).collect()}
    assert {whole[i].component_id for i in (1, 2, 3)} == {1} and {whole[i].component_id for i in (4, 5, 6)} == {4}
    assert whole[4].fingerprint == "0" * 16 and len(whole) == len(ODD)
    monkeypatch.setattr(simhash, "NODE_ROWS", 1)  # every node is cut into parts
    assert {r.doc_id: r for r in simhash.near_duplicates(odd).collect()} == whole
    assert simhash.near_duplicates(odd.limit(0)).count() == 0


def test_vectors_link_as_by_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 16))
    vectors = np.concatenate([base, base[:30] + rng.normal(size=(30, 16)) * 0.2, base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    found = {r.vec_id: r for r in hnsw.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()}
    assert [found[i].n_links for i in range(len(vectors))] == links.tolist()
    assert all(found[i].kept and found[i].n_links == 0 for i in (900, 901, 902, 903)) and found[90].component_id == 0


def test_links_of_small_groups_are_not_lost_beside_a_large_one():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1_500, 32))
    x[:1_000] = x[0] + 0.05 * x[:1_000]
    x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float32)
    layers = hnsw.build_layers(x)
    # No walk reaches the last 40 nodes.
    layers[-1][-40:] = -1
    layers[-1][layers[-1] >= 1_460] = -1
    queries = np.concatenate([x[:400], x[-40:]])
    q, n = hnsw.audited_links(x, layers, queries, 0.9)
    assert set(zip(q.tolist(), n.tolist())) == set(zip(*(a.tolist() for a in np.nonzero(queries @ x.T >= 0.9))))


def test_archives_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "u", None), (4, "u", "é" * 70_000)]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    files = warc.write_warcs(table, str(tmp_path / "w"))
    # Ranges far smaller than a record: each record is still read once.
    rows = {r.record_id: r for r in warc.read_warcs(spark, files, str(tmp_path / "w"), range_bytes=50).collect()}
    assert len(rows) == 4 and rows["urn:page:2"].record_type == "revisit" and rows["urn:page:2"].refers_to == "urn:page:1"
    for i, _, html in pages:
        body, row = (html or "").encode(), rows[f"urn:page:{i}"]
        assert row.payload_bytes == len(body) and row.payload_digest == base64.b32encode(hashlib.sha1(body).digest()).decode()
        assert row.payload is None or bytes(row.payload) == body


def test_archives_are_read_about_once(tmp_path):
    class Counted:
        """A file that counts the bytes read from it."""

        def __init__(self, file):
            self.file, self.seek, self.total = file, file.seek, 0

        def read(self, size):
            data = self.file.read(size)
            self.total += len(data)
            return data

    rng = np.random.default_rng(4)
    members = [warc.format_record(f"urn:page:{i}", "u", rng.bytes(int(n)), None) for i, n in enumerate(rng.integers(0, 3_000, 2_000))]
    junk = b"\x1f\x8b\x08\x00 no member " * 3  # made up: magic without a member, between two records
    path, size = tmp_path / "a.warc.gz", sum(map(len, members)) + len(junk)
    path.write_bytes(b"".join([*members[:500], junk, *members[500:]]))
    step, found, read = 1 << 20, [], 0
    for start in range(0, size, step):
        with open(path, "rb") as file:
            counted = Counted(file)
            found += [warc.parse_record(x)["record_id"] for x in warc.read_range(counted, start, min(size, start + step))]
            read += counted.total
    assert found == [f"urn:page:{i}" for i in range(2_000)] and read < 1.5 * size


def test_url_rules_and_hidden_words(spark):
    hosts = ["cheap-pills.info", "news.info", "garden.info", "cheap.info"] * 20 + ["cheappills.info"]
    urls = [f"http://{h}/a" for h in hosts] + ["https://X.Example.NET/en/1?q", "http://a.net", None, "no address"]
    rows = urlfilter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), queries.URL_RULES)
    found = {r.page_id: r for r in rows.collect()}
    assert found[80].verdict == "block" and found[1].verdict == "allow"
    assert tuple(found[81])[1:5] == ("x.example.net", "/en/1", "example.net/en/", "allow")
    assert found[82].rule is None and found[83].host == found[84].host == found[84].path == ""


def test_joined_names_on_many_pages_are_split(spark):
    # Made up for the test: popular hosts that run their words together, among many others.
    rng = np.random.default_rng(3)
    plain = ["".join(rng.choice(list("bcdfghklmnprstvz"), 7)) for _ in range(300)]
    hosts = [f"{x}.com" for x in plain] * 3 + [f"{x}-garden.org" for x in plain[:40]] + ["garden.net", "my-garden.net"] * 50
    hosts += [f"casino-{x}.com" for x in plain[:60]] * 5 + ["win-prizes.com", "big-win.org"]
    joined = ["casinowin.com", "www.casinowin.com", "m.casinowin.com:8080"]
    urls = [f"http://{h}/a" for h in hosts + joined * 400]
    found = urlfilter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), ())
    verdicts = {(r.host, r.verdict) for r in found.select("host", "verdict").distinct().collect()}
    assert {(h, "block") for h in joined} <= verdicts
    assert {("garden.net", "allow"), ("my-garden.net", "allow"), (f"{plain[50]}.com", "allow")} <= verdicts


def test_disguised_words_are_restored(spark):
    texts = spark.createDataFrame([("you idiot are a moron and stupid " + PROSE,)] * 20, "text string")
    model = toxicity.character_model(texts)
    assert [toxicity.restore(x, model) for x in ("1d10t", "m o r o n", "stuuuupid")] == ["idiot", "moron", "stupid"]


def test_words_set_apart_keep_their_neighbours_apart(spark):
    # Made-up insults, disguised for the test.
    texts = spark.createDataFrame([("you idiot are a moron and stupid ass " + PROSE,)] * 20, "text string")
    model = toxicity.character_model(texts)
    for text, word in [
        ("a m o r o n", b"moron"), ("y o u m o r o n", b"moron"), ("such an a$$", b"ass"), ("a$$!", b"ass"),
        ("t h e l a z y d o g a n d t h e b r o w n f o x a r e s t u p i d", b"stupid"), ("m o r o n", b"moron"),
    ]:
        assert word in toxicity.restored_words(text, model, {}), text


@pytest.mark.parametrize("job, label, folds, fold", [("document_quality", "quality", 3, 1), ("document_toxicity", "toxic", 5, 0)])
def test_scores_hold_on_unseen_labels(spark, data_root, job, label, folds, fold):
    folder = os.path.join(data_root, "sf0.1")
    rows = getattr(queries, job)(spark, folder).join(queries.table(spark, folder, "labels"), "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % folds == fold for r in rows)
    assert np.mean([r.predicted == r[label] for r in rows]) > 0.95


def test_languages_with_missing_evidence(spark, data_root, odd):
    docs = queries.table(spark, os.path.join(data_root, "sf0.01"), "documents")
    model = langid.train_text_model(docs)
    none = F.lit(None).cast("string")
    rows = langid.identify(docs, model, F.col("text"), none, none, none).join(docs, "doc_id").collect()
    assert np.mean([r.language == r.lang for r in rows]) > 0.95
    assert langid.identify(odd, model, F.col("text"), F.col("lang"), none, F.col("source")).count() == len(ODD)


def test_rare_languages_stay_known_in_large_tables(spark):
    # Made up for the test: one language with 5 texts among 60,000 of another.
    common = spark.range(60_000).select(F.lit("en").alias("lang"), F.concat(F.lit("the old river "), F.col("id").cast("string")).alias("text"))
    rare = spark.createDataFrame([("fi", f"vanha joki virtaa {i}") for i in range(5)] + [("xx", "zzz")] * 4, "lang string, text string")
    assert langid.train_text_model(common.unionByName(rare)).languages == ("en", "fi", langid.UNDETERMINED)


def test_empty_training_gives_neutral_scores(spark, odd):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    weights = quality.train_quality(odd, labels, F.lit(True))
    assert {r[0] for r in odd.select(quality.quality_score(F.col("text"), weights)).collect()} == {0.5}


def test_long_names_are_split_at_words_only():
    counts = np.zeros(urlfilter.CELLS + 1)
    for word in ("internationalization", "casino", "win"):
        counts[urlfilter._cell(word)] = 50
    split = lambda name: urlfilter.split_name(name, counts, 10_000.0)
    assert split("internationalizationcasinowin") == ["internationalization", "casino", "win"]
    unknown = "qwertzuiopasdfghjklyxcvbnmqwertz"
    assert split(unknown) == [unknown] and split("casino" * 11) == ["casino" * 11]
