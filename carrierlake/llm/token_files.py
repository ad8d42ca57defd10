"""Token ids of a corpus as patched frame-of-reference blocks.

The ids of all documents form one stream in ascending order of ``doc_id``. It is
cut into shards by ranges of ``doc_id`` and these into segments of whole documents;
a segment is one binary of blocks of 128 ids. A block stores its smallest id, and the
differences to it packed at the width that suits 90 per cent of them; the few wider
ones go to an exception list. The start of every block is indexed, so one block can be
read alone. Segments are rows of a Parquet table, which any storage that Spark
writes to can hold and which a lost executor cannot leave half written.

Segment layout, little-endian: number of ids (u32); per block the start of its bits
(u32), smallest id (u32), width (u8) and number of exceptions (u8); the packed bits;
per exception the difference (u32); per exception the place in its block (u8).
"""

from __future__ import annotations

import functools
import os
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carrierlake.llm.pretokens import encode_texts
from carrierlake.llm.stored import with_tasks_importing

BLOCK = 128
#: Share of a block's differences that fit the packed width.
PACKED_SHARE = 0.9
#: A segment ends with the document that brings it to so many ids.
SEGMENT_IDS = 1 << 18
#: Each worker remembers the ids of so many pieces of text.
REMEMBERED_PIECES = 300_000

SEGMENTS = "shard int, segment int, doc_ids array<long>, n_tokens array<int>, ids binary"


def pack(ids: np.ndarray) -> bytes:
    """The segment that holds ``ids`` (unsigned 32-bit)."""
    count = -(-len(ids) // BLOCK)
    values = np.full(count * BLOCK, ids[-1] if len(ids) else 0, dtype=np.uint32)
    values[:len(ids)] = ids
    values = values.reshape(count, BLOCK)
    base = values.min(axis=1) if count else np.zeros(0, np.uint32)
    apart = values - base[:, None]
    at = int(BLOCK * PACKED_SHARE)
    usual = np.partition(apart, at, axis=1)[:, at] if count else base
    width = np.ceil(np.log2(usual.astype(np.float64) + 1)).astype(np.uint8)
    outside = apart >> np.minimum(width, 31)[:, None] != 0
    outside[width == 32] = False
    starts = np.concatenate([[0], np.cumsum(width.astype(np.int64) * BLOCK // 8)])
    bits = np.zeros(starts[-1], dtype=np.uint8)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        split = (apart[rows][:, :, None] >> np.arange(w, dtype=np.uint32)).astype(np.uint8) & 1
        packed = np.packbits(split.reshape(len(rows), -1), axis=1, bitorder="little")
        bits[starts[rows][:, None] + np.arange(packed.shape[1])] = packed
    return b"".join(x.tobytes() for x in (
        np.array([len(ids)], "<u4"), starts[:-1].astype("<u4"), base.astype("<u4"), width,
        outside.sum(axis=1).astype(np.uint8), bits, apart[outside].astype("<u4"),
        np.nonzero(outside)[1].astype(np.uint8)))


def unpack(segment: bytes) -> np.ndarray:
    """The ids that a segment holds."""
    n = int(np.frombuffer(segment, "<u4", 1)[0])
    count = -(-n // BLOCK)
    place = 4

    def take(kind: str, items: int) -> np.ndarray:
        nonlocal place
        found = np.frombuffer(segment, kind, items, place)
        place += found.nbytes
        return found

    starts, base = take("<u4", count).astype(np.int64), take("<u4", count)
    width, exceptions = take("u1", count), take("u1", count)
    bits = take("u1", int(width.astype(np.int64).sum()) * BLOCK // 8)
    values = np.zeros((count, BLOCK), dtype=np.uint32)
    for w in np.unique(width[width > 0]):
        rows = np.flatnonzero(width == w)
        packed = bits[starts[rows][:, None] + np.arange(int(w) * BLOCK // 8)]
        split = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(rows), BLOCK, w)
        for k in range(w):
            values[rows] |= split[:, :, k].astype(np.uint32) << np.uint32(k)
    apart = take("<u4", int(exceptions.sum()))
    values[np.repeat(np.arange(count), exceptions), take("u1", len(apart))] = apart
    return (values + base[:, None]).reshape(-1)[:n]


def write_token_files(docs: DataFrame, tokenizer: bytes, path: str, end_id: int = 0) -> None:
    """Encode every text of ``docs`` and write all ids to the new folder ``path``.

    ``tokenizer`` is the content of a tokenizer's JSON file. Every document ends with
    ``end_id``; a null or empty text has that id only. Strings that look like special
    tokens are ordinary text. Rows that repeat a ``doc_id`` follow each other in the
    order of their texts; missing ids come first.
    """
    model = with_tasks_importing(docs).sparkSession.sparkContext.broadcast(tokenizer)
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_segments(model, end_id), SEGMENTS).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``doc_id, start, n_tokens, token_ids`` of every document in the files.

    ``start`` counts the ids of all documents before it; ``token_ids`` are
    little-endian unsigned 32-bit integers.
    """
    segments = with_tasks_importing(spark.read.schema(SEGMENTS).parquet(path))
    length = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    order = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard; the window over them is as small as the number of files.
    shards = (segments.groupBy("shard").agg(F.sum(length).alias("ids"))
              .select("shard", F.coalesce(F.sum("ids").over(order), F.lit(0)).alias("before")))
    inner = Window.partitionBy("shard").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = (segments.select("shard", "segment", length.alias("ids")).join(shards, "shard")
              .select("shard", "segment",
                      (F.col("before") + F.coalesce(F.sum("ids").over(inner), F.lit(0))).alias("first")))
    return (segments.join(F.broadcast(starts), ["shard", "segment"])
            .select("first", "doc_ids", "n_tokens", "ids")
            .mapInArrow(_documents, "doc_id long, start long, n_tokens long, token_ids binary"))


def _segments(model, end_id: int):
    def scan(batches):
        from pyspark import TaskContext
        shard, segment = TaskContext.get().partitionId(), 0
        ids_of = _encoder(model.value)
        doc_ids, ids, held = [], [], 0
        end = np.array([end_id], "<u4").tobytes()

        def row():
            return pa.RecordBatch.from_arrays(
                [pa.array([shard], pa.int32()), pa.array([segment], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())),
                 pa.array([[len(x) // 4 for x in ids]], pa.list_(pa.int32())),
                 pa.array([pack(np.frombuffer(b"".join(ids), "<u4"))], pa.binary())],
                names=["shard", "segment", "doc_ids", "n_tokens", "ids"])

        for batch in batches:
            found = (x for part in encode_texts(batch.column("text"), ids_of) for x in part.to_pylist())
            for doc_id, text_ids in zip(batch.column("doc_id").to_pylist(), found):
                doc_ids.append(doc_id)
                ids.append(text_ids + end)
                held += len(ids[-1]) // 4
                if held >= SEGMENT_IDS:
                    yield row()
                    doc_ids, ids, held = [], [], 0
                    segment += 1
        if doc_ids:
            yield row()
    return scan


@functools.lru_cache(maxsize=1)  # a worker keeps it, with the pieces it knows, for its next tasks
def _encoder(model: bytes):
    """A function from distinct pieces of text to their ids, which encodes each piece once.

    New pieces are encoded as one text in which their boundaries hold, as a single space
    or line feed always parts pieces. The tokens' lengths tell where each piece ends.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core already
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_buffer(model)
    tokenizer.encode_special_tokens = True
    vocabulary = tokenizer.get_vocab()
    size = np.zeros(max(vocabulary.values()) + 1, dtype=np.int64)
    size[list(vocabulary.values())] = [len(token) for token in vocabulary]  # one character stands for a byte
    known: dict[str, bytes] = {}
    before: dict[str, bytes] = {}  # what was known before the last clearing; pieces in use return from here

    def learn(new: list[str]) -> None:
        plain = [p for p in new if p[:2] != "  " and p.split() == [p.lstrip(" ")]]
        if plain:
            parts = [p if p[0] == " " else "\n" + p for p in plain]
            ids = np.array(tokenizer.encode_batch_fast(["".join(parts)], add_special_tokens=False)[0].ids, "<u4")
            ends = np.searchsorted(np.cumsum(size[ids]), np.cumsum([len(p.encode()) for p in parts])) + 1
            data, start = ids.tobytes(), 0
            for piece, end in zip(plain, (4 * ends).tolist()):
                known[piece] = data[start if piece[0] == " " else start + 4:end]
                start = end
        rest = list(set(new).difference(plain))
        for piece, found in zip(rest, tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            known[piece] = np.array(found.ids, "<u4").tobytes()

    def ids_of(words: pa.Array) -> pa.Array:
        nonlocal known, before
        if len(known) > REMEMBERED_PIECES:
            known, before = {}, known
        words = words.to_numpy(zero_copy_only=False).tolist()
        new = list(filterfalse(known.__contains__, words))
        known.update((piece, before[piece]) for piece in new if piece in before)
        learn(list(filterfalse(before.__contains__, new)))
        return pa.array(map(known.__getitem__, words), pa.large_binary())
    return ids_of


def _documents(batches):
    for batch in batches:
        for row in batch.to_pylist():
            ids = unpack(row["ids"])
            ends = np.cumsum(np.array(row["n_tokens"], dtype=np.int64))
            starts = ends - row["n_tokens"]
            yield pa.RecordBatch.from_arrays(
                [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["first"]), pa.array(ends - starts),
                 pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts, ends)], pa.binary())],
                names=["doc_id", "start", "n_tokens", "token_ids"])
