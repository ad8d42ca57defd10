"""Near-duplicate documents: an exact Jaccard self-join on word n-grams.

A document's set holds its distinct runs of ``shingle`` words. Two documents
link when the sets' intersection is at least ``percent`` per cent of their union;
linked documents, directly or through others, form one component.

The join never compares documents that cannot link:

* Documents with equal sets become one class before anything is joined.
* N-grams are ordered rarest first. Two linked sets must share an n-gram among
  the first few of each (the prefix), so only prefix n-grams are joined.
* Set sizes, the positions of the shared n-gram and how the n-grams after it spread
  over hash ranges bound the overlap; pairs that cannot reach the threshold are dropped.
* Each remaining pair is verified once on the whole sets.

Components do not need all pairs. Where lists of classes that share a prefix
n-gram are long, all classes are first compared with one of them, the pivot. Lists
whose classes then lie in one component are finished, which settles large groups of
copies in time proportional to their size. The rest goes on with another pivot, or is
compared in full once the pairs to check are bounded by the number of classes. No
link between components is lost, and no list is cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierlake.llm.components import connected_components
from carrierlake.llm.stored import store, with_tasks_importing
from carrierlake.llm.texts import as_long, chunks, mix, windows

#: N-gram frequencies are counted over all documents in this many hash buckets.
FREQUENCY_BUCKETS = 1 << 18
#: Up to this many document ids are broadcast to a scan; more are joined by a shuffle.
BROADCAST_IDS = 1_000_000
#: Lists are compared in full when that checks at most this many pairs per listed class;
#: the bound rises tenfold with each pivot, as each settles less than the one before.
PAIRS_PER_CLASS = 4

_SETS = "doc_id long, size long, set_a long, set_b long, bucket int, uses long"
_PREFIXES = "gram long, set_a long, size int, place int, later long"


def near_duplicate_components(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable by links, the row's own
    included. Words are runs of characters other than white space, with A to Z
    in lower case. A text with fewer than ``shingle`` words has its whole word
    sequence as its only n-gram. A null, empty or blank text has no n-grams and links
    with nothing. Repeated rows are kept; columns other than ``doc_id`` and
    ``text`` are ignored. An empty table gives an empty result.
    """
    docs = with_tasks_importing(docs).select("doc_id", "text")
    scanned = store(docs.mapInArrow(_sets(shingle), _SETS), "shingle-sets")
    sets = scanned.where("bucket is null").drop("bucket", "uses")
    classes = (sets.where("size > 0").groupBy("set_a", "set_b", "size")
               .agg(F.min("doc_id").alias("first_id")))
    links = _links(docs, classes, _frequencies(scanned), shingle, percent)
    merged = connected_components(links).withColumnRenamed("node", "first_id")
    named = (classes.join(merged, "first_id", "left")
             .select("set_a", "set_b", "size", F.coalesce("component", "first_id").alias("component")))
    return (sets.join(named, ["set_a", "set_b", "size"], "left")
            .select("doc_id", F.col("size").alias("n_shingles"),
                    F.coalesce("component", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Return ``docs`` with one row of each component, and all columns.

    Rows without words link with nothing, so they stay; of rows with equal ``doc_id`` and
    ``text`` one stays in any case. Missing and repeated ids are no hindrance.
    """
    own_id = F.xxhash64("doc_id", "text")
    found = near_duplicate_components(docs.select(own_id.alias("doc_id"), "text"), shingle, percent)
    kept = store(found.where("doc_id = component_id").select(F.col("doc_id").alias("own_id")).distinct(), "kept-rows")
    return (docs.select(own_id.alias("own_id"), F.struct("*").alias("row"))
            .join(kept, "own_id", "left_semi").dropDuplicates(["own_id"]).select("row.*"))


def shingles(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-gram hashes of each text of a column, in order."""
    for chunk in chunks(column):
        chunk.lower()
        starts, ends = chunk.words()
        words, owners = chunk.hashes(starts, ends), chunk.owner(starts)
        grams, first = windows(words, owners, size)
        gram_bounds = np.searchsorted(owners[first], np.arange(chunk.rows + 1))
        word_bounds = np.searchsorted(owners, np.arange(chunk.rows + 1))
        for i in range(chunk.rows):
            lo, hi = word_bounds[i], word_bounds[i + 1]
            if hi - lo >= size:
                yield np.unique(grams[gram_bounds[i]:gram_bounds[i + 1]])
            elif hi > lo:
                whole, _ = windows(words[lo:hi], owners[lo:hi], int(hi - lo))
                yield mix(whole + np.uint64(hi - lo))
            else:
                yield np.zeros(0, np.uint64)


def _signature(grams: np.ndarray) -> tuple[int, int]:
    """Two 64-bit numbers that tell sets of n-grams apart."""
    return tuple(int(mix(grams ^ np.uint64(salt)).sum(dtype=np.uint64).view(np.int64))
                 for salt in (0x51ED270B, 0xA0761D64))


def _bucket(grams: np.ndarray) -> np.ndarray:
    return (grams & np.uint64(FREQUENCY_BUCKETS - 1)).astype(np.int64)


def _sets(shingle: int):
    def scan(batches):
        uses = np.zeros(FREQUENCY_BUCKETS, dtype=np.int64)
        for batch in batches:
            sizes, signs = [], []
            for grams in shingles(batch.column("text"), shingle):
                np.add.at(uses, _bucket(grams), 1)
                sizes.append(len(grams))
                signs.append(_signature(grams))
            none = pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.int64())
            a, b = zip(*signs) if signs else ((), ())
            yield _rows(batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(a, pa.int64()),
                        pa.array(b, pa.int64()), *none)
        used = np.flatnonzero(uses)
        none = [pa.nulls(len(used), pa.int64())] * 4
        yield _rows(*none, pa.array(used.astype(np.int32)), pa.array(uses[used]))
    return scan


def _rows(*columns: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        list(columns), names=["doc_id", "size", "set_a", "set_b", "bucket", "uses"])


def _frequencies(scanned: DataFrame) -> np.ndarray:
    """Uses of each hash bucket: a table of fixed size, whatever the input."""
    counts = np.zeros(FREQUENCY_BUCKETS, dtype=np.int64)
    for row in scanned.where("bucket is not null").groupBy("bucket").agg(F.sum("uses")).toLocalIterator():
        counts[row[0]] = row[1]
    return counts


def _prefixes(shingle: int, percent: int, frequencies):
    """Rows for the rarest n-grams of each set, once per distinct set and task."""
    def scan(batches):
        uses, seen = frequencies.value, set()
        for batch in batches:
            out = []
            for grams in shingles(batch.column("text"), shingle):
                n = len(grams)
                sign = _signature(grams)
                if not n or sign in seen:
                    continue
                seen.add(sign)
                length = n - (percent * n + 99) // 100 + 1
                rarity = uses[_bucket(grams)]
                if length < n:
                    limit = np.partition(rarity, length - 1)[length - 1]
                    near = np.flatnonzero(rarity <= limit)
                else:
                    near = np.arange(n)
                order = near[np.lexsort((grams[near], rarity[near]))][:length]
                out.append((grams[order], sign[0], n, _later(grams, order)))
            if out:
                lengths = [len(x[0]) for x in out]
                repeat = lambda values, kind: pa.array(np.repeat(np.array(values, kind), lengths))
                yield pa.RecordBatch.from_arrays(
                    [as_long(np.concatenate([x[0] for x in out])), repeat([x[1] for x in out], np.int64),
                     repeat([x[2] for x in out], np.int32),
                     pa.array(np.concatenate([np.arange(k, dtype=np.int32) for k in lengths])),
                     as_long(np.concatenate([x[3] for x in out]))],
                    names=["gram", "set_a", "size", "place", "later"])
    return scan


def _later(grams: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each prefix n-gram, how many n-grams after it fall in each of 16 hash ranges.

    The 16 counts are kept modulo 16 in one number.
    """
    ranges = (grams >> np.uint64(60)).astype(np.int64)
    passed = np.cumsum(ranges[order][:, None] == np.arange(16), axis=0)
    left = (np.bincount(ranges, minlength=16) - passed) & 15
    return (left.astype(np.uint64) << (4 * np.arange(16, dtype=np.uint64))).sum(axis=1, dtype=np.uint64)


def _links(docs: DataFrame, classes: DataFrame, frequencies: np.ndarray,
           shingle: int, percent: int) -> DataFrame:
    """Verified links between classes, enough of them to connect every component."""
    spark = docs.sparkSession
    prefixes = docs.select("text").mapInArrow(
        _prefixes(shingle, percent, spark.sparkContext.broadcast(frequencies)), _PREFIXES)
    shared = (prefixes.groupBy("gram").agg(F.min("set_a").alias("one"), F.max("set_a").alias("other"))
              .where("one <> other").select("gram"))
    lists = store(prefixes.join(shared, "gram").dropDuplicates(["gram", "set_a"]), "prefix-lists")
    firsts = store(classes.select("set_a", "size", "first_id")
                   .join(lists.select("set_a").distinct(), "set_a", "left_semi"), "classes")
    most_pairs = PAIRS_PER_CLASS * firsts.count()
    lists = lists.join(firsts.select("set_a", F.col("first_id").alias("component")), "set_a")
    links = None
    while True:
        open_lists = (lists.groupBy("gram").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                                (F.count("*") - 1).alias("others")).where("least <> most"))
        lists = store(lists.join(open_lists.select("gram", "others"), "gram"), "open-lists")
        rows, twice = lists.agg(F.count("*"), F.sum("others")).first()
        if rows or links is None:
            partner = lists.select("gram", *[F.col(c).alias(f"p_{c}") for c in
                                             ("set_a", "size", "place", "later", "component")])
            complete = (twice or 0) <= 2 * most_pairs
            if not complete:
                pivots = store(_pivots(lists), "pivots")
                partner = partner.join(pivots, ["gram", "p_set_a"])
            found = _verified(docs, firsts, _possible(lists, partner, percent), shingle, percent)
            links = store(found if links is None else links.union(found), "links")
            if not complete:
                most_pairs *= 10
                merged = connected_components(links).withColumnRenamed("node", "first_id")
                named = (firsts.join(merged, "first_id", "left")
                         .select("set_a", F.coalesce("component", "first_id").alias("component")))
                lists = (lists.drop("component", "others").join(named, "set_a")
                         .join(pivots.withColumnRenamed("p_set_a", "set_a"), ["gram", "set_a"], "left_anti"))
                continue
        return links


def _pivots(lists: DataFrame) -> DataFrame:
    """For each list the class that is in most lists: the one with fewest n-grams of its own."""
    uses = lists.groupBy("set_a").agg(F.count("*").alias("uses"))
    return (lists.select("gram", "set_a").join(uses, "set_a")
            .groupBy("gram").agg(F.max(F.struct("uses", "set_a")).alias("top"))
            .select("gram", F.col("top.set_a").alias("p_set_a")))


def _possible(lists: DataFrame, partner: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs ``set_a, pivot`` of different components that can reach the threshold.

    It is enough to find a pair by its first common n-gram. Then none before it
    match, and after it at least as many differ as the counts by hash range do.
    """
    c = F.col
    apart = c("place") + c("p_place")
    for k in range(0, 64, 4):
        more = F.abs(F.shiftright("later", k).bitwiseAND(15) - F.shiftright("p_later", k).bitwiseAND(15))
        apart = apart + F.least(more, 16 - more)
    return (lists.withColumnRenamed("gram", "own_gram")
            .join(partner, (c("own_gram") == c("gram")) & (c("set_a") != c("p_set_a"))
                  & (c("component") != c("p_component"))
                  & (100 * F.least("size", "p_size") >= percent * F.greatest("size", "p_size"))
                  & ((100 + percent) * apart <= (100 - percent) * (c("size") + c("p_size"))))
            .select(F.greatest("set_a", "p_set_a").alias("set_a"), F.least("set_a", "p_set_a").alias("pivot"))
            .distinct())


def _verified(docs: DataFrame, firsts: DataFrame, pairs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Links ``a, b`` between the first documents of the classes of each pair."""
    pairs = store(pairs, "pairs")
    wanted = pairs.select("set_a").union(pairs.select("pivot")).distinct()
    wanted = store(firsts.join(wanted, "set_a", "left_semi").select("set_a", F.col("first_id").alias("doc_id")),
                   "compared")
    few = wanted.count() <= BROADCAST_IDS
    texts = docs.join(F.broadcast(wanted) if few else wanted, "doc_id").select("doc_id", "set_a", "text")
    texts = store(texts.mapInArrow(_own_texts(shingle), "set_a long, id long, text string")
                  .withColumn("mark", F.monotonically_increasing_id()), "compared-texts")
    # Rows may repeat; each class is compared by one of them.
    chosen = texts.groupBy("set_a").agg(F.min("mark").alias("mark"))
    marks = (pairs.join(chosen, "set_a")
             .join(chosen.select(F.col("set_a").alias("pivot"), F.col("mark").alias("p_mark")), "pivot"))
    other = texts.select(F.col("mark").alias("p_mark"), F.col("id").alias("b"), F.col("text").alias("p_text"))
    return (marks.select("mark", "p_mark").join(texts.select("mark", F.col("id").alias("a"), "text"), "mark")
            .join(other, "p_mark").select("a", "b", "text", "p_text")
            .mapInArrow(_similar(shingle, percent), "a long, b long"))


def _own_texts(shingle: int):
    """Texts that belong to the class they were fetched for: a ``doc_id`` may repeat with others."""
    def scan(batches):
        for batch in batches:
            signs = [_signature(x)[0] if len(x) else None for x in shingles(batch.column("text"), shingle)]
            own = batch.filter(pc.equal(batch.column("set_a"), pa.array(signs, pa.int64())))
            yield own.select(["set_a", "doc_id", "text"]).rename_columns(["set_a", "id", "text"])
    return scan


def _similar(shingle: int, percent: int):
    def scan(batches):
        for batch in batches:
            keep = []
            for one, other in zip(shingles(batch.column("text"), shingle), shingles(batch.column("p_text"), shingle)):
                common = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(100 * common >= percent * (len(one) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return scan
