"""Sub-word encoding and decoding of whole texts through a table of distinct words.

The vocabulary in use never merges across white space, so a text's ids are the
ids of its words in order.  Documents are dealt into blocks of bounded size.
Each block sends the list of its distinct words to the word table, where every
distinct word is encoded once for each span of blocks, and gets the ids back in
list order; the block then puts the ids in place by word position.  Texts, word
lists and ids travel compressed, a few bytes per word.  A span keeps both the
parts of the word table and the lists that a part receives bounded, so the
number of lists grows in proportion to the texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

#: Bytes of text in one block of documents; a block is assembled by one task.
BLOCK_BYTES = 32 << 20
#: Blocks that share one word table (16 GB of text), and the most parts that the table has.
SPAN_BLOCKS = 512
#: White space of Unicode outside ASCII, which the tokenizer treats as a blank.
_WIDE_SPACE = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: Marks that often follow a word.
_MARKS = ".,;:!?$%&*#|"
#: A word of plain letters, with marks after it or not.
_PLAIN = r"^(?P<core>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[.,;:!?$%&*#|]*)$"
_PLAIN_ONLY = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
#: Odd factors, one per place in a word, for hashing many words at once.
_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))

IDS = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])


def split_words(texts: pa.Array) -> pa.ListArray:
    """Each text's runs of characters other than ASCII white space; empty strings may stand at its ends."""
    return pc.ascii_split_whitespace(texts)


def read_tokenizer(path: str) -> str:
    """The tokenizer file's content, which travels to the tasks with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _pack(table: pa.Table | pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=2))) as out:
        out.write(table)
    return sink.getvalue().to_pybytes()


def _unpack(payload: bytes) -> pa.Table:
    return pa.ipc.open_stream(payload).read_all()


def _deal_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each batch's documents by block."""
    for batch in batches:
        if not batch.num_rows:
            continue
        order = pc.sort_indices(batch, sort_keys=[("block", "ascending")])
        batch = batch.take(order)
        blocks = batch["block"].to_numpy()
        cuts = np.flatnonzero(np.diff(blocks, prepend=blocks[0] - 1, append=blocks[-1] + 1))
        plain = [_WIDE_SPACE.sub(" ", x) for x in batch["text"].to_pylist()]
        docs = pa.record_batch({"doc_id": batch["doc_id"], "text": pa.array(plain, pa.string())})
        for i in range(0, len(cuts) - 1, 64):
            part = list(zip(cuts[i : i + 64], cuts[i + 1 : i + 65]))
            yield pa.record_batch(
                {"block": blocks[[a for a, _ in part]], "docs": [_pack(docs.slice(a, b - a)) for a, b in part]}
            )


def _buckets(words: pa.Array, buckets: int) -> np.ndarray:
    """Deal words by a hash of their letters without case and the marks around them."""
    bare = pc.utf8_trim(pc.utf8_lower(words), characters=_MARKS)
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(bare).to_numpy(), dtype=np.int64)])
    letters = np.frombuffer(bare.buffers()[2] or b"", np.uint8)[: offsets[-1]].astype(np.uint64)
    place = np.arange(len(letters)) - np.repeat(offsets[:-1], np.diff(offsets))
    sums = np.append(np.uint64(0), np.cumsum((letters + np.uint64(7)) * _POWERS[place % len(_POWERS)], dtype=np.uint64))
    return ((sums[offsets[1:]] - sums[offsets[:-1]]) >> np.uint64(20)) % np.uint64(buckets)


def _list_words(buckets: int) -> Callable:
    """Per block, the distinct words, dealt to the parts of the word table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, list[pa.Array]] = {}
        for batch in batches:
            for block, docs in zip(batch["block"].to_pylist(), batch["docs"]):
                words = split_words(_unpack(docs.as_buffer())["text"].combine_chunks()).flatten()
                found.setdefault(block, []).append(pc.unique(words))
        for block in list(found):
            words = pc.unique(pa.concat_arrays(found.pop(block)))
            bucket = _buckets(words, buckets)
            order = np.argsort(bucket, kind="stable")
            words, ends = words.take(pa.array(order)), np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
            full = np.flatnonzero(np.diff(ends))
            yield pa.record_batch({
                "block": pa.array([block] * len(full), pa.int32()),
                "bucket": pa.array(full, pa.int32()),
                "words": pa.array([_pack(pa.table({"word": words.slice(ends[i], ends[i + 1] - ends[i])})) for i in full], pa.binary()),
            })

    return run


def _lists(codes: list[list[int]]) -> pa.ListArray:
    return pa.array(codes, pa.list_(pa.int32()))


def _encode_words(tokenizer: str) -> Callable:
    """Encode each distinct word of a bucket once; return every block's list with the ids beside it."""
    closes = np.array([bool(x) and x.endswith("</w>") for x in id_pieces(tokenizer).to_pylist()])

    def run(table: pa.Table) -> pa.Table:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks run side by side already
        from tokenizers import Tokenizer

        coder = Tokenizer.from_str(tokenizer)
        coder.no_truncation()
        coder.no_padding()

        def encode_plain(words: pa.Array) -> pa.Array:
            """Words of plain letters are one unit each: many are encoded as one text and told apart by their last pieces."""
            ids = np.array(coder.encode_batch_fast([" ".join(words.to_pylist())], add_special_tokens=False)[0].ids, np.int32)
            ends = np.concatenate([[0], np.flatnonzero(closes[ids]) + 1]).astype(np.int32)
            return pa.ListArray.from_arrays(ends, ids) if len(ends) == len(words) + 1 else encode_any(words)

        def encode_any(words: pa.Array) -> pa.Array:
            return _lists([x.ids for x in coder.encode_batch_fast(words.to_pylist(), add_special_tokens=False)])

        lists = [_unpack(x.as_buffer())["word"].combine_chunks() for x in table["words"]]
        every = pa.concat_arrays(lists).dictionary_encode()
        # A plain word and the marks after it never merge, so both are looked up apart.
        halves = pc.extract_regex(every.dictionary, _PLAIN)
        core = pc.if_else(halves.is_valid(), pc.utf8_lower(pc.struct_field(halves, "core")), every.dictionary)
        marks = pc.fill_null(pc.struct_field(halves, "marks"), "")
        units = pa.concat_arrays([core, marks]).dictionary_encode()
        plain = pc.match_substring_regex(units.dictionary, _PLAIN_ONLY)
        codes = [_lists([])]
        for kind, encoder in ((plain, encode_plain), (pc.invert(plain), encode_any)):
            some = units.dictionary.filter(kind)
            codes += [encoder(some.slice(i, 5_000)) for i in range(0, len(some), 5_000)]
        place = np.empty(len(plain), np.int64)
        place[np.concatenate([np.flatnonzero(plain), np.flatnonzero(pc.invert(plain))])] = np.arange(len(plain))
        pairs = place[units.indices.to_numpy()].reshape(2, -1).T.ravel()
        joined = pa.concat_arrays(codes).take(pa.array(pairs))
        ids = pa.ListArray.from_arrays(joined.offsets.take(pa.array(np.arange(0, len(pairs) + 1, 2))), joined.values)
        ends = np.cumsum([0, *map(len, lists)]).tolist()
        packed = [_pack(pa.table({"word": x, "ids": ids.take(every.indices[a:b])})) for x, a, b in zip(lists, ends, ends[1:])]
        return pa.table({"block": table["block"], "coded": pa.array(packed, pa.binary())})

    return run


def _place_ids(consume: Callable[[pa.RecordBatch], pa.RecordBatch], schema: pa.Schema) -> Callable:
    """Look up each word position of a block's documents in the block's own part of the word table."""

    def run(docs: pa.Table, coded: pa.Table) -> Iterator[pa.RecordBatch]:
        table = pa.concat_tables(_unpack(x.as_buffer()) for x in coded["coded"]).combine_chunks()
        rows = pa.concat_tables(_unpack(x.as_buffer()) for x in docs["docs"]).combine_chunks()
        codes, texts = table["ids"].chunk(0), rows["text"].chunk(0)
        words = split_words(texts)
        seen, offsets = words.flatten().dictionary_encode(), words.offsets
        place = pc.index_in(seen.dictionary, value_set=table["word"].chunk(0))
        for first in range(0, len(texts), 1000):
            ends = offsets.slice(first, 1001)
            ids = codes.take(place.take(seen.indices.slice(ends[0].as_py(), ends[-1].as_py() - ends[0].as_py())))
            lists = pa.ListArray.from_arrays(ids.offsets.take(pc.subtract(ends, ends[0])), ids.values)
            yield consume(pa.record_batch([rows["doc_id"].chunk(0).slice(first, 1000), lists], schema=IDS))

    def whole(docs: pa.Table, coded: pa.Table) -> pa.Table:
        return pa.Table.from_batches(run(docs, coded), schema)

    return whole


def _same(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch


def encode(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    consume: Callable[[pa.RecordBatch], pa.RecordBatch] = _same,
    schema: str = "doc_id bigint, ids array<int>",
    block_bytes: int = BLOCK_BYTES,
    span_blocks: int = SPAN_BLOCKS,
) -> DataFrame:
    """Encode every whole text: one row ``(doc_id, ids)`` per input row.

    ``tokenizer`` is the content of a tokenizers file whose pre-tokenizer
    splits at white space.  The ids equal its ``encode(text,
    add_special_tokens=False)`` without truncation and padding.  A null text
    counts as empty and has no ids; rows with a null or repeated id are each
    encoded; other columns are not read.  ``consume`` may turn each batch of
    ids into something smaller, of the given schema, before it leaves the task.
    Each block is assembled in a partition of its own.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    packed = (
        rows.select("doc_id", "text", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"))
        .mapInArrow(_deal_blocks, "block int, docs binary")
        .repartitionById(blocks, "block")
    )
    words = packed.mapInArrow(_list_words(min(blocks, span_blocks)), "block int, bucket int, words binary")
    shared = words.groupBy("bucket", F.floor(F.col("block") / span_blocks).alias("span"))
    coded = shared.applyInArrow(_encode_words(tokenizer), "block int, coded binary").repartitionById(blocks, "block")
    target = to_arrow_schema(StructType.fromDDL(schema))
    return packed.groupBy("block").cogroup(coded.groupBy("block")).applyInArrow(_place_ids(consume, target), schema)


def id_pieces(tokenizer: str) -> pa.Array:
    """The id-to-piece table: the piece of id ``i`` is element ``i``; gaps are null."""
    content = json.loads(tokenizer)
    vocabulary = content["model"]["vocab"] | {x["content"]: x["id"] for x in content["added_tokens"]}
    pieces: list[str | None] = [None] * (max(vocabulary.values()) + 1)
    for piece, number in vocabulary.items():
        pieces[number] = piece
    return pa.array(pieces, pa.string())


def join_pieces(ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """Per list of ids, their pieces joined by one space."""
    found = pieces.take(ids.flatten())
    offsets = pc.subtract(ids.offsets, ids.offsets[0])
    return pc.binary_join(pa.ListArray.from_arrays(offsets, found), " ")


def decode(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Turn ids back into text: ``(doc_id, text)``, equal to the library's ``decode(ids, skip_special_tokens=False)``.

    Made for tokenizers without a decoder step, which join their pieces by
    spaces.  The piece table has one entry per vocabulary id, so its size does
    not depend on the data.  Null ids give a null text.
    """
    pieces = id_pieces(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                lists = part["ids"]
                text = join_pieces(pc.fill_null(lists, []), pieces)
                text = pc.if_else(pc.is_valid(lists), text, pa.scalar(None, pa.string()))
                yield pa.record_batch({"doc_id": part["doc_id"], "text": text})

    rows = encoded.select(F.col(id_col).alias("doc_id"), F.col(ids_col).cast("array<int>").alias("ids"))
    return rows.mapInArrow(run, "doc_id bigint, text string")


def fingerprints(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode and decode every text of ``docs`` (``doc_id``, ``text``) and digest both results.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (decimal ids joined by one
    space) and ``decoded_sha256`` (decoded text in UTF-8).
    """
    from hashlib import sha256

    pieces = id_pieces(tokenizer)
    decimals = pa.array([str(i) for i in range(len(pieces))])

    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, of_ids, of_text = [], [], []
        for start in range(0, batch.num_rows, 100):
            ids = batch["ids"].slice(start, 100)
            counts += pc.list_value_length(ids).to_pylist()
            of_ids += [sha256(x.as_buffer()).hexdigest() for x in join_pieces(ids, decimals)]
            of_text += [sha256(x.as_buffer()).hexdigest() for x in join_pieces(ids, pieces)]
        return pa.record_batch({
            "doc_id": batch["doc_id"], "n_tokens": pa.array(counts, pa.int64()),
            "ids_sha256": pa.array(of_ids, pa.string()), "decoded_sha256": pa.array(of_text, pa.string()),
        })

    return encode(
        docs, tokenizer, consume=digest,
        schema="doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    )
