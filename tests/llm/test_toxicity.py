"""Toxicity: the rules of the grammar, and held-out accuracy on made-up insults."""

from __future__ import annotations

import random

import pytest

from carrierlake.llm.clause_grammar import INSULT, OTHER, TARGET, after, clause_weight
from carrierlake.llm.toxicity import learn, score_toxicity

DOCS = "doc_id long, text string, score string"
LABELS = "doc_id long, label int"


def weight(sentence: str, *insults: str) -> float:
    words = sentence.lower().encode().split()
    return clause_weight(words, {k: 4.0 for k, word in enumerate(words) if word.decode() in (insults or ("idiot",))})


def test_rules_of_the_grammar():
    plain = weight("what an idiot")
    assert weight("you are an idiot") > plain > weight("he is not an idiot") > 0
    assert weight("they said he was an idiot") < plain
    assert weight("an idiot like you") > plain
    assert weight("i will kill you", "-") > plain
    assert weight("i will kill the engine", "-") == weight("you are not here", "-") == weight("", "-") == 0
    assert weight("he said i will kill you", "-") == 0


def test_composition_applies_both_rules():
    first, second = after(TARGET, 2, {INSULT: 7}), after(7, 1, {OTHER: 9})
    both, state, written = first.then(second), 0, []
    for read in (INSULT, TARGET, INSULT, OTHER, OTHER):
        written.append(int(both.write[state, read]))
        state = int(both.follow[state, read])
    assert written == [INSULT, TARGET, 7, 9, OTHER]


@pytest.fixture(scope="module")
def labelled(prose):
    """Texts of invented words; toxic ones hold forms of two invented insults."""
    rng, rows = random.Random(5), []
    for k in range(900):
        words = prose(k, 60)
        toxic = k % 6 == 0
        for _ in range(3 if toxic else 0):
            words.insert(rng.randrange(60), rng.choice(["grubzok", "wexifla"]) + rng.choice(["", "en", "ity", "or"]))
        rows.append((k, " ".join(words) + ".", int(toxic)))
    return rows


def test_learned_insults_are_found_in_held_out_texts(spark, labelled):
    docs = spark.createDataFrame([(k, text, "clash") for k, text, _ in labelled], DOCS)
    labels = spark.createDataFrame([(k, toxic) for k, _, toxic in labelled if k % 3 != 1], LABELS)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, learn(docs, labels)).collect()}
    held_out = [(scores[k] >= 0.7) == bool(toxic) for k, _, toxic in labelled if k % 3 == 1]
    assert len(scores) == 900 and sum(held_out) / len(held_out) > 0.98


def test_odd_rows_and_no_labels(spark):
    rows = [(1, None), (2, ""), (3, "..."), (4, "You are an idiot!"), (4, "You are an idiot!"), (5, "A quiet day, no more."),
            (None, "YOU PATHETIC CLOWN " * 20_000), (6, "he is not an idiot in any way that i would know of")]
    docs = spark.createDataFrame([(*row, "") for row in rows], DOCS)
    for labels in ([], [(1, 1), (2, None), (None, 0)], [(5, 0), (5, 0)]):
        scores = [(r.doc_id, r.score) for r in score_toxicity(docs, learn(docs, spark.createDataFrame(labels, LABELS))).collect()]
        assert len(scores) == len(rows)
        assert {k for k, score in scores if score >= 0.7} == {4, None}
        assert len({score for k, score in scores if k in (1, 2, 3, 5)}) == 1
    assert score_toxicity(docs.limit(0), learn(docs.limit(0), spark.createDataFrame([], LABELS))).collect() == []
