"""Byte-level BPE encoding and decoding with one encoding per frequent word.

A corpus repeats its words, so words are encoded and not texts:

1. Words are counted over all documents. The most frequent, up to a fixed number, are
   encoded once and sent to every task.
2. Each task cuts its documents into words and puts the ids in their places. It encodes
   the other words itself, once for each run of documents that it cuts together.

So no text and no word of a document is shuffled. Decoding looks up the bytes of each
token id in the vocabulary table.
"""

from __future__ import annotations

import base64
import functools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from carrierlake.llm.pretokens import CUT_BYTES, SPLIT_PATTERN, cut, encode_texts, joined
from carrierlake.llm.stored import with_tasks_importing
from carrierlake.llm.texts import chunks

#: So many of the most frequent words are sent to every task (about 10 MB).
FREQUENT_WORDS = 400_000
#: Tasks decode so many texts at once.
SLICE_ROWS = 512

TOKENS = "doc_id long, n_tokens int, token_ids binary"


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: bytes of each token and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Return ``doc_id, n_tokens, token_ids`` for every row of ``docs``.

    ``token_ids`` holds the ids as little-endian unsigned 32-bit integers. Strings
    that look like special tokens are ordinary text. A null or empty text has no
    tokens. Rows that repeat a ``doc_id`` are encoded each for itself.
    """
    context = with_tasks_importing(docs).sparkSession.sparkContext
    vocabulary = context.broadcast(ranks)
    frequent = (docs.select("text").mapInArrow(_count_words, "word string, uses long")
                .groupBy("word").agg(F.sum("uses").alias("uses"))
                .orderBy(F.desc("uses"), "word").limit(FREQUENT_WORDS).select("word")
                .mapInArrow(_encode_frequent(vocabulary), "word string, ids binary").toArrow())
    return docs.select("doc_id", "text").mapInArrow(_encode_documents(context.broadcast(frequent), vocabulary), TOKENS)


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Return the rows of ``tokens`` with ``text_bytes``, the bytes of their ids.

    Null ids give null bytes; an id outside the vocabulary fails the job.
    """
    vocabulary = with_tasks_importing(tokens).sparkSession.sparkContext.broadcast(ranks)

    def scan(batches):
        token_bytes = {rank: token for token, rank in vocabulary.value.items()}
        by_id = pa.array(map(token_bytes.get, range(max(token_bytes, default=-1) + 1)), pa.large_binary())
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                yield part.append_column("text_bytes", _decoded(part.column("token_ids"), by_id))

    return tokens.mapInArrow(scan, StructType([*tokens.schema, StructField("text_bytes", BinaryType())]))


def _decoded(token_ids: pa.Array, by_id: pa.Array) -> pa.Array:
    ids = [x or b"" for x in token_ids.to_pylist()]
    found = by_id.take(pa.array(np.frombuffer(b"".join(ids), "<u4")))
    if found.null_count:
        raise ValueError("a token id is not in the vocabulary")
    text = joined(found, np.cumsum([0, *(len(x) // 4 for x in ids)]))
    return pc.if_else(token_ids.is_valid(), text, pa.scalar(None, pa.binary()))


def _count_words(batches):
    """Uses of the words that stand more than once in texts cut together; no other can be frequent."""
    for batch in batches:
        for chunk in chunks(batch.column("text"), CUT_BYTES):
            words, uses = cut(chunk)[0].value_counts().flatten()
            counted = pa.RecordBatch.from_arrays([words, uses], names=["word", "uses"])
            yield counted.filter(pc.greater(uses, 1))


@functools.lru_cache(maxsize=1)  # a worker keeps it for its next tasks
def _encoding(vocabulary) -> tiktoken.Encoding:
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.value, special_tokens={})


def _encode_words(words: pa.Array, vocabulary) -> pa.Array:
    """The ids of each word."""
    encode_word = _encoding(vocabulary).encode_ordinary
    ids = list(map(encode_word, words.to_numpy(zero_copy_only=False)))
    ends = 4 * np.cumsum([0, *map(len, ids)], dtype=np.int64)
    values = np.array([i for word in ids for i in word], "<u4")
    return pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _encode_frequent(vocabulary):
    def scan(batches):
        for batch in batches:
            yield batch.append_column("ids", _encode_words(batch.column("word"), vocabulary).cast(pa.binary()))
    return scan


def _encode_documents(frequent, vocabulary):
    def scan(batches):
        known = frequent.value.column("word").combine_chunks()
        known_ids = frequent.value.column("ids").cast(pa.large_binary()).combine_chunks()

        def ids_of(words: pa.Array) -> pa.Array:
            place = pc.index_in(words, value_set=known)
            rare = place.is_null()
            own = pa.array(np.arange(len(known), len(known) + place.null_count, dtype=np.int32))
            all_ids = pa.concat_arrays([known_ids, _encode_words(words.filter(rare), vocabulary)])
            return all_ids.take(pc.replace_with_mask(place, rare, own))

        for batch in batches:
            row = 0
            for ids in encode_texts(batch.column("text"), ids_of):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(ids)), pc.divide(pc.binary_length(ids), pa.scalar(4, pa.int32())), ids],
                    names=["doc_id", "n_tokens", "token_ids"])
                row += len(ids)
    return scan
