"""Near-duplicate components against a comparison of all pairs."""

from __future__ import annotations

import random

import pytest

from carrierlake.llm import near_duplicates
from carrierlake.llm.near_duplicates import near_duplicate_components

SCHEMA = "doc_id long, text string, size string, component string"


def words_of(text):
    return (text or "").encode().lower().split()


def brute_force(rows, shingle, percent):
    """Smallest linked id per row, from every pair of sets."""
    sets = []
    for _, text in rows:
        w = words_of(text)
        runs = {tuple(w[i:i + shingle]) for i in range(len(w) - shingle + 1)}
        sets.append(runs or ({tuple(w)} if w else set()))
    label = [r[0] for r in rows]
    changed = True
    links = [(i, j) for i in range(len(rows)) for j in range(i)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            low = min(label[i], label[j])
            if (label[i], label[j]) != (low, low):
                label[i] = label[j] = low
                changed = True
    return sorted((r[0], len(s), c) for r, s, c in zip(rows, sets, label))


def copies(prose, seed, n, edits):
    """A text and n copies of it with words replaced one after another."""
    base, rng, out = prose(seed, 60), random.Random(seed), []
    for k in range(n):
        text = list(base)
        for _ in range(rng.randint(0, edits)):
            text[rng.randrange(len(text))] = f"edit{k}"
        out.append(" ".join(text))
    return out


@pytest.mark.parametrize("pairs_per_class,shingle,percent", [(50, 3, 90), (50, 2, 60), (1, 5, 80)])
def test_equals_comparison_of_all_pairs(spark, prose, monkeypatch, shingle, percent, pairs_per_class):
    monkeypatch.setattr(near_duplicates, "PAIRS_PER_CLASS", pairs_per_class)
    texts = [None, "", " \n\t ", "one", "One", "one two", "TWO one", "ação é", "AÇÃO é", "x " * 5000]
    for seed in range(8):
        texts += copies(prose, seed, 9, 1 + seed % 4)
    texts += [" ".join(prose(100 + s, 40)) for s in range(20)]
    shared = " ".join(prose(7, 12))
    texts += [f"{shared} {' '.join(prose(200 + s, 3))}" for s in range(12)]
    texts += [texts[12]] * 5
    rows = list(enumerate(texts))
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    got = near_duplicate_components(df, shingle, percent)
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, shingle, percent)


def test_empty_table(spark):
    assert near_duplicate_components(spark.createDataFrame([], SCHEMA)).count() == 0


def test_repeated_rows_and_missing_ids(spark):
    rows = [(3, "a b c d e f", None, None)] * 2 + [(None, "q r s t u v", None, None), (1, "a b c d e f", None, None)]
    got = near_duplicate_components(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in got) == [(0, 0), (1, 1), (3, 1), (3, 1)]
