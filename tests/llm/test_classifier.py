"""Held-out accuracy of the classifier on made-up texts of two kinds."""

from __future__ import annotations

import random

from carrierlake.llm import classifier

DOCS = "doc_id long, text string, label string, score string"


def texts(prose, n):
    """Texts of one vocabulary each; label 0 marks those with some damaged words."""
    rng, out = random.Random(4), []
    for i in range(n):
        words, label = prose(i % 97, 80 + i % 50), i % 2
        if not label:
            for _ in range(20):
                words[rng.randrange(len(words))] = rng.choice(["%%", "zzq", "xxkw", "qqj"]) + str(i % 7)
        out.append((i, " ".join(words), label))
    return out


def test_held_out_accuracy(spark, prose):
    rows = texts(prose, 600)
    odd = [(1000, None), (1001, ""), (1002, " \n "), (1003, "word " * 50000), (None, "no id")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t, _ in rows] + [(i, t, "x", "y") for i, t in odd], DOCS)
    labels = spark.createDataFrame([(i, label) for i, _, label in rows if i % 3] + [(1000, 1), (None, 0), (1, None)],
                                   "doc_id long, label int")
    got = classifier.score(docs, classifier.train(docs, labels)).collect()
    assert len(got) == len(rows) + len(odd) and all(0 <= r.score <= 1 for r in got)
    score = {r.doc_id: r.score for r in got}
    held_out = [(score[i] >= 0.5) == label for i, _, label in rows if i % 3 == 0]
    assert sum(held_out) > 0.95 * len(held_out)
    assert score[1000] == score[1001] == score[1002]


def test_one_label_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "good text", "x", "y"), (2, "other", "x", "y")], DOCS)
    labels = spark.createDataFrame([(1, 1)], "doc_id long, label int")
    assert {round(r.score, 6) for r in classifier.score(docs, classifier.train(docs, labels)).collect()} == {0.666667}
    model = classifier.train(docs, labels.limit(0))
    assert {r.score for r in classifier.score(docs, model).collect()} == {0.5}
    assert classifier.score(docs.limit(0), model).count() == 0
