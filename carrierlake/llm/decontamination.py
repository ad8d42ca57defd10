"""Finding benchmark passages in documents with spaced seeds.

A spaced seed is a fixed mask over a short run of words; only the marked words are
hashed. Two passages that differ in single words still agree under one of the masks,
as the changed words fall on its gaps. Seeds of the benchmark are joined with those
of all documents. Each hit says how an item would lie over a document; there the
words are compared one by one, and the best stretch is kept if enough of it agrees.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrierlake.llm.filters import bitmap, in_bitmap
from carrierlake.llm.stored import store, with_tasks_importing
from carrierlake.llm.texts import Chunk, as_long, chunks, mix

#: Marked words count; all masks span eight words.
MASKS = ("11101011", "11010111", "10111101")
SPAN = len(MASKS[0])
#: Up to this many document ids are broadcast to a scan; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: A differing word costs as much as so many equal words gain.
MISMATCH = 3
#: A whole item may differ in one of so many words, wherever they stand.
WORDS_PER_CHANGE = 8

_IS_WORD = np.zeros(256, dtype=bool)
_IS_WORD[48:58] = _IS_WORD[97:123] = _IS_WORD[128:] = True


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Return ``doc_id, item_id, first_word, n_words, n_equal`` for each passage found.

    A document holds a benchmark item (``item_id, text``) if a stretch of at least
    ``min_words`` words, or the whole item if that is shorter, agrees word by word
    except for single differing words, each made up for by three equal ones. It also holds
    an item that stands there from end to end with at most one in eight words changed. Words are
    runs of ASCII letters, digits and other non-ASCII characters, with A to Z in lower
    case. Each pair of document and item is returned once, with its longest stretch;
    rows that share a ``doc_id`` but not the text can each add one. Null and empty texts
    hold nothing, items without an id are left out, and items of under eight words
    are found only where they stand unchanged.
    """
    found = _passages(docs, benchmark, min_words)
    rows = docs.select("doc_id", _text_id("text"))
    small = found.select("text_id").distinct().count() <= BROADCAST_IDS
    return (rows.join(F.broadcast(found) if small else found, "text_id")
            .select("doc_id", "item_id", "first_word", "n_words", "n_equal").distinct())


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Return the rows of ``docs`` whose text holds no benchmark passage, with all columns."""
    found = store(_passages(docs, benchmark, min_words).select("text_id").distinct(), "contaminated")
    return (docs.select(_text_id("text"), F.struct("*").alias("row"))
            .join(F.broadcast(found) if found.count() <= BROADCAST_IDS else found, "text_id", "left_anti")
            .select("row.*"))


def _text_id(column: str) -> Column:
    return F.xxhash64(column).alias("text_id")


def _passages(docs: DataFrame, benchmark: DataFrame, min_words: int) -> DataFrame:
    """The longest stretch for each pair of distinct text and item: ``text_id`` instead of ``doc_id``."""
    items = (with_tasks_importing(benchmark).where("text is not null and item_id is not null")
             .select("item_id", "text").distinct())
    seeds = store(items.mapInArrow(_item_seeds, "seed long, item_id long, item_place int, size int").distinct(),
                  "benchmark-seeds")
    sizes = sorted({SPAN, *(row[0] for row in seeds.select("size").distinct().collect())})
    known = docs.sparkSession.sparkContext.broadcast((bitmap(seeds, "seed"), sizes))

    texts = docs.where("text is not null").select(_text_id("text"), "text")
    hits = (texts.mapInArrow(_document_seeds(known), "text_id long, seed long, place int").join(seeds, "seed")
            .select("text_id", "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct())
    shifts = store(hits.groupBy("text_id", "item_id").agg(F.collect_list("shift").alias("shifts")), "seed-hits")
    found = shifts.select("text_id").distinct()
    few = found.count() <= BROADCAST_IDS
    held = texts.join(F.broadcast(found) if few else found, "text_id", "left_semi").dropDuplicates(["text_id"])
    pairs = shifts.join(items.select("item_id", F.col("text").alias("item")), "item_id").join(held, "text_id")
    return store(pairs.select("text_id", "item_id", "shifts", "item", "text")
                 .mapInArrow(_verify(min_words), "text_id long, item_id long, first_word long, n_words long, n_equal long")
                 .groupBy("text_id", "item_id")
                 .agg(F.max(F.struct("n_equal", "n_words", (-F.col("first_word")).alias("before"))).alias("best"))
                 .select("text_id", "item_id", (-F.col("best.before")).alias("first_word"), "best.n_words", "best.n_equal"),
                 "passages")


def _words(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a chunk's words in lower case, and the text of each."""
    chunk.lower()
    starts, ends = chunk.spans(_IS_WORD[chunk.data])
    return chunk.hashes(starts, ends), chunk.owner(starts)


def _seeds(words: np.ndarray, owners: np.ndarray, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs under a mask, and the first word of each run."""
    n = len(words) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    value = np.full(n, len(mask) * 1000 + int(mask, 2), dtype=np.uint64)
    for k, marked in enumerate(mask):
        if marked == "1":
            value = mix(value + words[k:k + n])
    first = np.flatnonzero(owners[:n] == owners[len(mask) - 1:])
    return value[first], first


def _item_masks(size: int) -> tuple[str, ...]:
    """Masks for an item; one that is as long as a mask can also differ in its first or last word."""
    return _masks(min(size, SPAN)) + (_masks(SPAN - 1) if size == SPAN else ())


def _masks(size: int) -> tuple[str, ...]:
    return MASKS if size == SPAN else ("1" * size,)


def _item_seeds(batches):
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            words, owners = _words(chunk)
            lengths = np.bincount(owners, minlength=chunk.rows)
            bounds = np.concatenate([[0], np.cumsum(lengths)])
            for i in range(chunk.rows):
                if not lengths[i]:
                    continue
                part = words[bounds[i]:bounds[i + 1]]
                for mask in _item_masks(int(lengths[i])):
                    found, first = _seeds(part, np.zeros(len(part)), mask)
                    item = batch.column("item_id")[chunk.first_row + i].as_py()
                    yield pa.RecordBatch.from_arrays(
                        [as_long(found), pa.array([item] * len(found), pa.int64()), pa.array(first.astype(np.int32)),
                         pa.array([len(mask)] * len(found), pa.int32())], names=["seed", "item_id", "item_place", "size"])


def _document_seeds(known):
    def scan(batches):
        wanted, sizes = known.value
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                words, owners = _words(chunk)
                begins = np.searchsorted(owners, np.arange(chunk.rows))
                for mask in (m for size in sizes for m in _masks(size)):
                    found, first = _seeds(words, owners, mask)
                    keep = in_bitmap(wanted, found)
                    found, first = found[keep], first[keep]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("text_id").take(pa.array(owners[first] + chunk.first_row)), as_long(found),
                         pa.array((first - begins[owners[first]]).astype(np.int32))], names=["text_id", "seed", "place"])
    return scan


def _verify(min_words: int):
    def scan(batches):
        for batch in batches:
            out = []
            texts = [[w for c in chunks(batch.column(name)) for w in _by_text(c)] for name in ("text", "item")]
            for row, (doc, item, shifts) in enumerate(zip(*texts, batch.column("shifts").to_pylist())):
                best = max((_overlap(doc, item, shift) for shift in shifts), default=(0, 0, 0))
                if best[1] < min(min_words, len(item)):
                    best = max((_whole(doc, item, shift) for shift in shifts), default=(0, 0, 0))
                if best[1] >= min(min_words, len(item)) > 0:
                    out.append((row, -best[2], best[1], best[0]))
            rows, first, size, equal = zip(*out) if out else ((), (), (), ())
            at = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_id").take(at), batch.column("item_id").take(at),
                 *(pa.array(x, pa.int64()) for x in (first, size, equal))],
                names=["text_id", "item_id", "first_word", "n_words", "n_equal"])
    return scan


def _by_text(chunk: Chunk) -> list[np.ndarray]:
    words, owners = _words(chunk)
    return np.split(words, np.searchsorted(owners, np.arange(1, chunk.rows)))


def _overlap(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Equal words, words and minus the first word of the best stretch of an item laid at ``shift``."""
    low, high = max(0, shift), min(len(doc), shift + len(item))
    if high <= low:
        return 0, 0, 0
    equal = doc[low:high] == item[low - shift:high - shift]
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -MISMATCH))])
    least = np.minimum.accumulate(total)
    end = int(np.argmax(total - least))
    start = int(np.flatnonzero(total[:end + 1] == least[end])[-1])
    return int(equal[start:end].sum()), end - start, -(low + start)


def _whole(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """As ``_overlap`` for the item from end to end, or zeros if too many words differ."""
    if shift < 0 or shift + len(item) > len(doc):
        return 0, 0, 0
    equal = int((doc[shift:shift + len(item)] == item).sum())
    return (equal, len(item), -shift) if (len(item) - equal) * WORDS_PER_CHANGE <= len(item) else (0, 0, 0)
