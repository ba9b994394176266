"""Token records: a round trip through the files, in order and shuffled, and damage that is noticed."""

import io

import pytest

from adpulse.llm import queries, records

# Made up: nulls, blanks of all kinds, a marker of the tokenizer, repeated ids, a row without an id.
ODD = [
    (3, "It's <|endoftext|> café   x $$$ 42 "), (1, None), (2, ""), (5, " lead and trail "), (5, " lead and trail "), (5, "same id"),
    (None, "no id\n here"), (4, "tab\tand\n\n lines \n"), (9, "a few plain words, and more. " * 3000), (8, "\x1c a  b c'd 'll"),
]


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    docs = spark.createDataFrame([(*x, "clash") for x in ODD], "doc_id bigint, text string, ids string")
    folder = str(tmp_path_factory.mktemp("records"))
    return records.write_records(docs, queries.byte_tokenizer(), folder, end_id=2, file_bytes=30_000), folder


def test_records_hold_the_ids_of_the_library_in_order(written):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_str(queries.byte_tokenizer())
    want = sorted((i if i is not None else -1, [*coder.encode(text or "", add_special_tokens=False).ids, 2]) for i, text in ODD)
    files, folder = written
    assert files.count() > 1
    rows = sorted(records.read_records(files, folder).collect(), key=lambda r: r.start)
    assert sorted((r.doc_id if r.doc_id is not None else -1, r.ids) for r in rows) == want
    assert [r.doc_id for r in rows] == sorted((i for i, _ in ODD), key=lambda i: (i is not None, i))
    assert [r.start for r in rows] == [sum(len(x.ids) for x in rows[:k]) for k in range(len(rows))]
    shuffled = records.read_records(files, folder, seed=3)
    assert sorted(shuffled.collect(), key=lambda r: r.start) == rows


def test_no_documents(spark, tmp_path):
    files = records.write_records(spark.createDataFrame([], "doc_id bigint, text string"), queries.byte_tokenizer(), str(tmp_path))
    assert files.count() == 0 and records.record_checksums(files, str(tmp_path)).count() == 0


def test_damage_is_noticed():
    whole = records.frame(b"some body")
    assert records.read_frame(io.BytesIO(whole)) == b"some body"
    for broken in (whole[:-1], whole[:5], b"\x01" + whole[1:], whole.replace(b"some", b"same")):
        with pytest.raises(ValueError):
            records.read_frame(io.BytesIO(broken))
