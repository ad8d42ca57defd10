"""Boilerplate lines by a log-template tree.

Lines reach a leaf of a tree of fixed depth by their number of words and their first
words; words with a digit count as variable, except in lines of one or two words. In a leaf, a word stays constant where
enough lines have it at the same place, and every other word is a variable field. Lines
with the same constant words share a template. Templates that recur across documents are
boilerplate, and their lines are dropped.

Copies of a document would make all its lines recur. So copies and near copies count
once, however many there are: a template must occur in several texts of which no two are
copies of each other. Samples of three-word runs tell that: what stands in the lines that
only one text has is found again in its copies, with a few words changed, but not in a page
that merely has the same header and footer. Removing copies is the work of
``near_duplicates``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierlake.llm.filters import bitmap, in_bitmap
from carrierlake.llm.stored import store, with_tasks_importing
from carrierlake.llm.texts import Chunk, as_long, chunks, mix

#: Leading words on the way to a leaf.
DEPTH = 3
#: In shorter lines words with a digit are no variables: little else would be left of the line.
VARIABLE_FROM = 3
#: A template needs this share of constant words; lines with more variable words stand alone.
CONSTANT_SHARE = 0.7
#: A text is summarised by its smallest hash of a three-word run in each of so many classes.
SAMPLES = 128
#: Two texts are copies if they share so much of what stands in lines of their own.
COPY_SHARE = 0.1
#: With less than this in lines of their own, two texts are compared by all other lines.
OWN_SHARE = 0.08

#: Marks a sample from a line that other texts have too, and one from the line in question.
_SHARED, _SAME = np.uint8(64), np.uint8(128)
_LARGEST = np.uint64(2**64 - 1)
#: So many lines get their samples at a time.
_SLICE = 1 << 14
_LINES = "text_id long, line int, leaf long, line_id long, words array<int>, around binary"


def drop_recurring_lines(docs: DataFrame, min_surroundings: int = 3) -> DataFrame:
    """Return ``docs`` with recurring lines taken out of ``text``, and ``n_dropped``.

    Lines end at a line feed; the rest of a text is joined by line feeds again. A
    template is dropped when it occurs in at least ``min_surroundings`` texts of which no
    two are copies or near copies of each other. No row is dropped: a text may become
    empty, a null text stays null.
    All other columns are kept; ``n_dropped`` replaces a column of that name.
    """
    docs = with_tasks_importing(docs).drop("n_dropped")
    own_id = F.xxhash64("text").alias("text_id")
    texts = docs.where("text is not null").select(own_id, "text")
    seen = store(texts.mapInArrow(_leaves, "leaf long, line_id long, text_id long").groupBy("leaf", "line_id")
                 .agg(F.min("text_id").alias("a"), F.max("text_id").alias("b"), F.count("*").alias("n")), "seen-lines")
    # A leaf with one text holds no recurring template; most lines end here.
    leaves = (seen.groupBy("leaf").agg(F.min("a").alias("a"), F.max("b").alias("b"), F.sum("n").alias("n"))
              .where((F.col("a") != F.col("b")) & (F.col("n") >= min_surroundings)))
    known = docs.sparkSession.sparkContext.broadcast(
        (bitmap(leaves, "leaf"), bitmap(seen.where("a <> b"), "line_id")))
    recurring = store(texts.mapInArrow(_lines(known), _LINES), "lines")
    templates = _templates(recurring, min_surroundings)
    named = (recurring.drop("words").join(templates, ["leaf", "line_id"], "left")
             .withColumn("template", F.coalesce("template", "line_id")))
    # Spread by template and surrounding, so that a frequent line is compared in many tasks.
    groups = (named.select("leaf", "template", "around").distinct()
              .mapInArrow(_different(min_surroundings), "leaf long, template long, n int, around array<binary>")
              .groupBy("leaf", "template")
              .agg(F.max("n").alias("n"), F.flatten(F.collect_list("around")).alias("around"))
              .where((F.col("n") >= min_surroundings) | (F.size("around") >= min_surroundings)))
    dropped = store(groups.mapInArrow(_recurs(min_surroundings), "leaf long, template long"), "recurring-templates")
    places = (named.join(dropped, ["leaf", "template"], "left_semi")
              .groupBy("text_id").agg(F.collect_set("line").alias("drop_lines")))
    rest = F.filter(F.split("row.text", "\n", -1), lambda line, k: ~F.array_contains("drop_lines", k))
    text = F.when(F.col("drop_lines").isNull(), F.col("row.text")).otherwise(F.array_join(rest, "\n"))
    return (docs.select(own_id, F.struct("*").alias("row")).join(places, "text_id", "left")
            .select(F.col("row").withField("text", text).alias("row"),
                    F.coalesce(F.size("drop_lines"), F.lit(0)).cast("long").alias("n_dropped"))
            .select("row.*", "n_dropped"))


def _templates(lines: DataFrame, support: int) -> DataFrame:
    """The template of each distinct line: its constant words."""
    distinct = store(lines.groupBy("leaf", "line_id").agg(F.count("*").alias("n"), F.first("words").alias("words")),
                     "distinct-lines")
    words = distinct.select("leaf", "line_id", "n", F.size("words").alias("size"), F.posexplode("words").alias("place", "word"))
    constant = (words.groupBy("leaf", "place", "word").agg(F.sum("n").alias("uses"))
                .where(F.col("uses") >= support).drop("uses"))
    return (words.join(constant, ["leaf", "place", "word"])
            .groupBy("leaf", "line_id").agg(F.count("*").alias("kept"), F.first("size").alias("size"),
                                            F.sum(F.xxhash64("place", "word").cast("decimal(38,0)")).alias("sum"))
            .where(F.col("kept") >= CONSTANT_SHARE * F.col("size"))
            .select("leaf", "line_id", F.xxhash64("sum", "kept").alias("template")))


def _lines_of(chunk: Chunk) -> tuple[np.ndarray, ...]:
    """Words of a chunk, and for each line its first word, number of words, text, number, leaf and hash."""
    starts, ends = chunk.words()
    digits = np.zeros(len(chunk.data) + 1, dtype=np.int64)
    np.cumsum((chunk.data >= 48) & (chunk.data <= 57), out=digits[1:])
    breaks = np.zeros(len(chunk.data) + 1, dtype=np.int64)
    np.cumsum(chunk.data == 10, out=breaks[1:])
    owners = chunk.owner(starts)
    line_of = breaks[starts] - breaks[chunk.bounds[owners]]
    first = np.flatnonzero(np.append(True, (np.diff(owners) != 0) | (np.diff(line_of) != 0)))[:len(starts)]
    size = np.diff(np.append(first, len(starts)))
    variable = (digits[ends] > digits[starts]) & np.repeat(size >= VARIABLE_FROM, size)
    words = np.where(variable, np.uint64(1), chunk.hashes(starts, ends))
    total = np.append(np.uint64(0), np.cumsum(
        mix(words + mix((np.arange(len(words)) - np.repeat(first, size)).astype(np.uint64)))))
    leaf = size.astype(np.uint64)
    for k in range(DEPTH):
        deep = size > k
        leaf[deep] = mix(leaf[deep] + words[first[deep] + k])
    line_id = mix(total[first + size] - total[first] + size.astype(np.uint64))
    return words, first, size, owners[first], line_of[first], leaf, line_id


def _around(words: np.ndarray, first: np.ndarray, size: np.ndarray, owner: np.ndarray, leaf: np.ndarray,
            line_id: np.ndarray, shared: np.ndarray, wanted: np.ndarray) -> Iterator[np.ndarray]:
    """Samples of the texts around the wanted lines, a slice of lines at a time.

    A sample is six bits of a hash, or 0 if the text has none in that class. The other bits
    tell whether it comes from a line that other texts share, and from the line itself.
    """
    runs = words.copy()
    runs[:-2] = mix(mix(words[:-2]) + words[1:-1]) + words[2:]
    short = size < 3
    runs[first[short]] = leaf[short]
    n = np.maximum(size - 2, 1)
    line = np.repeat(np.arange(len(first)), n)
    hashes = mix(runs[np.repeat(first - np.cumsum(n) + n, n) + np.arange(len(line))])
    text = np.cumsum(np.append(False, np.diff(owner) != 0))[:len(first)]
    place = text[line] * SAMPLES + (hashes % np.uint64(SAMPLES)).astype(np.int64)
    least = np.full((int(text[-1]) + 1 if len(text) else 0) * SAMPLES, _LARGEST)
    np.minimum.at(least, place, hashes)
    source, common = np.zeros(len(least), np.uint64), np.zeros(len(least), bool)
    smallest = np.flatnonzero(hashes == least[place])
    source[place[smallest]] = line_id[line[smallest]]
    common[place[smallest]] = shared[line[smallest]]
    sample = np.where(least == _LARGEST, 0, 1 + (least >> np.uint64(32)) % np.uint64(63)).astype(np.uint8) | common * _SHARED
    sample, source = sample.reshape(-1, SAMPLES), source.reshape(-1, SAMPLES)
    for k in range(0, len(wanted), _SLICE):
        part = wanted[k:k + _SLICE]
        same = (source[text[part]] == line_id[part, None]) & (sample[text[part]] > 0)
        yield sample[text[part]] | same * _SAME


def _copies(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the texts around a line are copies of each other, for each row."""
    equal = (a ^ b) % _SHARED == 0
    own = ((a > 0) & (a < _SHARED)) | ((b > 0) & (b < _SHARED))
    other = ((a > 0) & (a < _SAME)) | ((b > 0) & (b < _SAME))
    few = own.sum(axis=1) < OWN_SHARE * other.sum(axis=1)
    compared = np.where(few[:, None], other, own)
    return (equal & compared).sum(axis=1) >= COPY_SHARE * compared.sum(axis=1)


def _representatives(group: np.ndarray, around: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` rows of each group that are no copies of each other.

    Where a group has fewer, all its other rows are copies of one of them.
    """
    left, found = np.argsort(group, kind="stable"), []
    while len(left) and len(found) < most:
        head = np.append(True, np.diff(group[left]) != 0)
        found.append(left[head])
        left = left[~_copies(around[found[-1]][np.cumsum(head) - 1], around[left])]
    return np.concatenate(found) if found else left


def _samples(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, SAMPLES)


def _different(most: int):
    """Representatives of each template's surroundings in a batch; none are sent where their number is enough."""
    def scan(batches):
        for batch in batches:
            keys = np.stack([batch.column(name).to_numpy() for name in ("leaf", "template")], axis=1)
            keys, group = np.unique(keys, axis=0, return_inverse=True)
            group = group.reshape(-1)
            rows = _representatives(group, _samples(batch.column("around")), most)
            rows = rows[np.argsort(group[rows], kind="stable")]
            n = np.bincount(group[rows], minlength=len(keys))
            sent = np.where(n < most, n, 0)
            around = batch.column("around").take(pa.array(rows[n[group[rows]] < most]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(n.astype(np.int32)),
                 pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sent)).astype(np.int32)), around)],
                names=["leaf", "template", "n", "around"])
    return scan


def _recurs(most: int):
    """The templates with enough surroundings that are no copies of each other."""
    def scan(batches):
        for batch in batches:
            keep = [n >= most or len(_representatives(np.zeros(len(around), int), _samples(around), most)) >= most
                    for n, around in zip(batch.column("n").to_pylist(), (x.values for x in batch.column("around")))]
            yield batch.select(["leaf", "template"]).filter(pa.array(keep, pa.bool_()))
    return scan


def _leaves(batches):
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            _, _, _, owner, _, leaf, line_id = _lines_of(chunk)
            yield pa.RecordBatch.from_arrays(
                [as_long(leaf), as_long(line_id), batch.column("text_id").take(pa.array(owner + chunk.first_row))],
                names=["leaf", "line_id", "text_id"])


def _lines(known):
    """One row for each line in a busy leaf, with its surroundings."""
    def scan(batches):
        busy, common = known.value
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                words, first, size, owner, line, leaf, line_id = _lines_of(chunk)
                keep = np.flatnonzero(in_bitmap(busy, leaf))
                shared, done = in_bitmap(common, line_id), 0
                for around in _around(words, first, size, owner, leaf, line_id, shared, keep):
                    part = keep[done:done + len(around)]
                    done += len(around)
                    ends = np.cumsum(size[part])
                    word = np.repeat(first[part] - ends + size[part], size[part]) + np.arange(ends[-1])
                    short = (words[word] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                    samples = pa.Array.from_buffers(pa.binary(), len(part), [
                        None, pa.py_buffer(np.arange(len(part) + 1, dtype=np.int32) * np.int32(SAMPLES)), pa.py_buffer(around)])
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("text_id").take(pa.array(owner[part] + chunk.first_row)),
                         pa.array(line[part].astype(np.int32)), as_long(leaf[part]), as_long(line_id[part]),
                         pa.ListArray.from_arrays(pa.array(np.append(0, ends).astype(np.int32)), pa.array(short)), samples],
                        names=["text_id", "line", "leaf", "line_id", "words", "around"])
    return scan
