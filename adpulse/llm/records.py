"""Token sequences as length-delimited binary records, with an offset index beside each file.

A record is framed so that a reader can skip it, and notice damage, without
knowing its content:

    length    8 bytes, little-endian
    checksum  4 bytes, of the length
    body      ``length`` bytes
    checksum  4 bytes, of the body

Checksums are CRC-32 values, masked because a checksum of data that holds
checksums itself is weak.  A body holds the bytes per id (1), whether the
document has an id (1), the document's id (8) and the token ids.  The index has
16 bytes per record: where the record starts, and how many token ids the file
holds before it.  With it, records can be read in any order.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from adpulse.llm.bpe import id_pieces
from adpulse.llm.warc import open_store
from adpulse.runtime import checkpoint_dir

#: Bytes of text whose tokens go into one file.
FILE_BYTES = 32 << 20
#: Documents encoded together, and distinct words encoded as one text.
BLOCK_DOCS, BLOCK_WORDS = 4_000, 2_000
#: Layouts of a length, a checksum and the start of a body.
_LENGTH, _CHECK, _HEAD = "<Q", "<I", "<B?q"
_INDEX = np.dtype([("offset", "<u8"), ("start", "<u8")])
#: A blank before other white space or at the end, where a text may not be cut.
_LOOSE_BLANK = r" ([\s\x0b\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]|$)"

FILES = "part int, path string, records bigint, tokens bigint"


def masked(data: bytes) -> int:
    """The CRC-32 of ``data``, rotated by 15 bits and moved by a constant."""
    check = crc32(data)
    return ((check >> 15 | check << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(body: bytes) -> bytes:
    length = struct.pack(_LENGTH, len(body))
    return length + struct.pack(_CHECK, masked(length)) + body + struct.pack(_CHECK, masked(body))


def read_frame(file) -> bytes:
    """The body of the record at the file's position; an error if it is cut off or damaged."""

    def part(size: int) -> bytes:
        data = file.read(size + 4)
        if len(data) != size + 4 or struct.pack(_CHECK, masked(data[:-4])) != data[-4:]:
            raise ValueError("damaged record")
        return data[:-4]

    return part(struct.unpack(_LENGTH, part(8))[0])


def byte_level_encoder(tokenizer: str) -> Callable[[pa.Array], pa.ListArray]:
    """A function that gives each text's ids, as the tokenizers library does without special tokens of its own.

    A byte-level tokenizer starts a new unit at every blank before a word.  So
    texts are cut there, each distinct word of a block is encoded once, and its
    ids are put in place.  Texts with other blanks are encoded whole.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the tasks run side by side already
    from tokenizers import Tokenizer

    coder = Tokenizer.from_str(tokenizer)
    coder.no_truncation()
    coder.no_padding()
    opens = np.array([bool(x) and x.startswith("Ġ") for x in id_pieces(tokenizer).to_pylist()])

    def whole(texts: list[str]) -> pa.ListArray:
        return pa.array([x.ids for x in coder.encode_batch_fast(texts, add_special_tokens=False)], pa.list_(pa.int32()))

    def after_blanks(words: list[str]) -> pa.ListArray:
        """Many words are encoded as one text and told apart by the blanks that their first pieces hold."""
        ids = np.array(coder.encode_batch_fast([" " + " ".join(words)], add_special_tokens=False)[0].ids, np.int32)
        starts = np.append(np.flatnonzero(opens[ids]), len(ids)).astype(np.int32)
        return pa.ListArray.from_arrays(starts, ids) if len(starts) == len(words) + 1 else whole([" " + x for x in words])

    def by_words(texts: pa.Array) -> pa.ListArray:
        cut = pc.split_pattern(texts, " ")
        ends = cut.offsets.to_numpy()
        words = cut.flatten().dictionary_encode()
        place = words.indices.to_numpy().astype(np.int64)
        first = ends[:-1]
        heads, own = np.unique(place[first], return_inverse=True)
        place[first] = len(words.dictionary) + own
        distinct = words.dictionary.to_pylist()
        codes = [after_blanks(distinct[i : i + BLOCK_WORDS]) for i in range(0, len(distinct), BLOCK_WORDS)]
        codes.append(whole([distinct[i] for i in heads]))
        ids = pa.concat_arrays(codes).take(pa.array(place))
        return pa.ListArray.from_arrays(ids.offsets.take(pa.array(ends)), ids.values)

    def run(texts: pa.Array) -> pa.ListArray:
        loose = pc.match_substring_regex(texts, _LOOSE_BLANK)
        if not pc.any(loose).as_py():
            return by_words(texts) if len(texts) else whole([])
        order = pc.array_sort_indices(pc.cast(loose, pa.int8()))
        tight = len(texts) - pc.sum(loose).as_py()
        sorted_texts = texts.take(order)
        parts = [by_words(sorted_texts[:tight])] if tight else []
        return pa.concat_arrays([*parts, whole(sorted_texts[tight:].to_pylist())]).take(pc.array_sort_indices(order))

    return run


def write_records(
    docs: DataFrame, tokenizer: str, folder: str, id_col: str = "doc_id", text_col: str = "text",
    end_id: int | None = None, file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Encode every whole text and write one record per document under ``folder``, in ascending order of the ids.

    Returns the files written, in that order: ``part``, ``path``, ``records``
    and ``tokens``; the index of ``x.tokens`` is ``x.index``.  ``end_id`` is
    added after each document.  A null text counts as empty.  Rows without an id
    come first, and rows that share an id stand together, each with a record of
    its own.  Other columns are not read, and an empty table gives no files.
    Every task attempt writes files of its own name and only those of finished
    tasks are returned, so a lost executor leaves no half-written file in use.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    largest = max(len(id_pieces(tokenizer)) - 1, end_id or 0)
    kind = np.dtype("<u2" if largest < 1 << 16 else "<u4")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, index, out, place, tokens = byte_level_encoder(tokenizer), [], None, 0, 0
        store, base = open_store(folder)
        path = f"{base}/{uuid.uuid4().hex}"
        end = np.array([] if end_id is None else [end_id], kind)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_DOCS):
                part = batch.slice(start, BLOCK_DOCS)
                lists = encode(part["text"])
                ids, cuts = lists.values.to_numpy().astype(kind), lists.offsets.to_numpy()
                if out is None:
                    store.create_dir(base, recursive=True)
                    out = store.open_output_stream(f"{path}.tokens", compression=None)
                for doc, a, b in zip(part["id"].to_pylist(), cuts[:-1].tolist(), cuts[1:].tolist()):
                    body = struct.pack(_HEAD, kind.itemsize, doc is not None, doc or 0) + ids[a:b].tobytes() + end.tobytes()
                    index.append((place, tokens))
                    place += out.write(frame(body))
                    tokens += b - a + len(end)
        if out is not None:
            out.close()
            with store.open_output_stream(f"{path}.index", compression=None) as beside:
                beside.write(np.array(index, _INDEX).tobytes())
            yield pa.record_batch({
                "part": pa.array([TaskContext.get().partitionId()], pa.int32()), "path": [f"{path}.tokens"],
                "records": pa.array([len(index)], pa.int64()), "tokens": pa.array([tokens], pa.int64()),
            })

    # Rows that share an id are told apart by a hash, so that many of them can be dealt to several files.
    order = ["id", F.xxhash64("text")]
    dealt = rows.repartitionByRange(size // file_bytes + 1, *order).sortWithinPartitions(*order)
    return dealt.mapInArrow(write, FILES).checkpoint()


def read_records(
    files: DataFrame, folder: str, seed: int | None = None,
    consume: Callable[[np.ndarray], object] = np.ndarray.tolist, value: str = "ids array<int>",
) -> DataFrame:
    """Read the records of ``files`` back: ``doc_id``, ``start`` (ids in all files before it), ``n_tokens`` and a value.

    The value is the list of ids, or what ``consume`` makes of them.  With a
    ``seed`` each file's records come in a random order, found through its index.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = f"doc_id bigint, start bigint, n_tokens bigint, {value}"
    target = to_arrow_schema(StructType.fromDDL(schema))
    before = F.sum("tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    numbered = files.select("path", F.coalesce(before, F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = open_store(folder)
        for batch in batches:
            for path, first in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                with store.open_input_file(f"{path.removesuffix('.tokens')}.index") as beside:
                    index = np.frombuffer(beside.read(), _INDEX)
                if seed is not None:
                    index = np.random.default_rng(seed).permutation(index)
                with store.open_input_stream(path) if seed is None else store.open_input_file(path) as file:
                    for block in range(0, len(index), BLOCK_DOCS):
                        found = []
                        for offset, start in index[block : block + BLOCK_DOCS].tolist():
                            if seed is not None:
                                file.seek(offset)
                            body = read_frame(file)
                            width, named, doc = struct.unpack_from(_HEAD, body)
                            ids = np.frombuffer(body, f"<u{width}", offset=struct.calcsize(_HEAD))
                            found.append((doc if named else None, first + start, len(ids), consume(ids)))
                        yield pa.record_batch([pa.array(x, f.type) for x, f in zip(zip(*found), target)], schema=target)

    return numbered.repartition(max(1, files.count()), "path").mapInArrow(read, schema)


def record_checksums(files: DataFrame, folder: str) -> DataFrame:
    """Per document, read from its record: ``doc_id``, ``start``, ``n_tokens`` and the CRC-32 of its ids as 32-bit numbers."""
    return read_records(files, folder, consume=lambda ids: crc32(ids.astype("<u4").tobytes()), value="ids_crc32 bigint")
