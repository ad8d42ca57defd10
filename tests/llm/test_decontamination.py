"""Benchmark passages in documents, against passages laid into made-up texts."""

from __future__ import annotations

import random

from carrierlake.llm.decontamination import contaminated_passages, drop_contaminated

DOCS = "doc_id long, text string, item_id string, text_id string, row string"
ITEMS = "item_id long, text string, seed string, doc_id string"


def docs(spark, rows):
    return spark.createDataFrame([(i, t, "a", "b", "c") for i, t in rows], DOCS)


def items(spark, rows):
    return spark.createDataFrame([(i, t, "a", "b") for i, t in rows], ITEMS)


def changed(words, every, rng):
    """The words with one in ``every`` replaced."""
    out = list(words)
    for k in range(every // 2, len(out), every):
        out[k] = f"changed{rng.randrange(1000)}"
    return out


def test_finds_whole_partial_and_changed_passages(spark, prose):
    rng = random.Random(2)
    bench = {i: prose(1000 + i, 40) for i in range(20)}
    rows, want = [], {}
    for d in range(60):
        around, item = prose(d, 120), bench[d % 20]
        if d < 20:
            passage, words = item, 40
        elif d < 40:
            passage, words = item[5:25], 20
        else:
            passage, words = changed(item, 9, rng), None
        at = rng.randrange(120)
        rows.append((d, " ".join(around[:at]) + "\n" + ", ".join(passage).title() + ". " + " ".join(around[at:])))
        want[d, d % 20] = (at, words)
    clean = [(100 + d, " ".join(prose(5000 + d, 200))) for d in range(40)]
    # Twelve common words are too few for a passage.
    clean += [(200, " ".join(prose(7, 50) + bench[3][:12] + prose(8, 50)))]
    table, bench_table = docs(spark, rows + clean), items(spark, [(i, " ".join(w)) for i, w in bench.items()])
    got = {(r.doc_id, r.item_id): r for r in contaminated_passages(table, bench_table).collect()}
    assert got.keys() == want.keys()
    for pair, (at, words) in want.items():
        if words:
            assert (got[pair].first_word, got[pair].n_words, got[pair].n_equal) == (at, words, words)
    left = drop_contaminated(table, bench_table)
    assert left.columns == table.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(d for d, _ in clean)


def test_short_items_are_found_with_any_single_word_changed(spark, prose):
    bench = {size: prose(3000 + size, size) for size in range(8, 18)}
    rows, want = [], {}
    for size, item in bench.items():
        for k in range(size):
            passage = [*item[:k], "changed", *item[k + 1:]]
            want[len(rows)] = size
            rows.append((len(rows), " ".join(prose(len(rows), 20) + passage + prose(7000 + len(rows), 20))))
    found = contaminated_passages(docs(spark, rows), items(spark, [(i, " ".join(w)) for i, w in bench.items()])).collect()
    assert {r.doc_id: r.item_id for r in found} == want
    assert all(r.n_equal >= r.item_id - 4 and 20 <= r.first_word <= 24 for r in found)


def test_odd_rows(spark, prose):
    item = " ".join(prose(1, 30))
    bench = items(spark, [(1, item), (1, item), (2, None), (3, ""), (None, item), (4, "two words"), (5, "é")])
    rows = [(1, item), (1, item), (1, "x " + item), (None, item), (2, None), (3, ""), (4, "has two words here"),
            (5, "word " * 50000 + item), (6, "two other words")]
    got = contaminated_passages(docs(spark, rows), bench).collect()
    assert sorted((r.doc_id or 0, r.item_id, r.first_word) for r in got) == [
        (0, 1, 0), (1, 1, 0), (1, 1, 1), (4, 4, 1), (5, 1, 50000)]
    left = drop_contaminated(docs(spark, rows), bench).collect()
    assert sorted(r.doc_id for r in left) == [2, 3, 6]


def test_empty_tables(spark):
    some, none = docs(spark, [(1, "one two three")]), items(spark, [])
    assert contaminated_passages(some, none).count() == 0
    assert drop_contaminated(some, none).count() == 1
    assert contaminated_passages(some.limit(0), items(spark, [(1, "one two three")])).count() == 0
