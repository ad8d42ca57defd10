"""Quality figures against plain counting, and the vote model on drawn votes."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from carrierlake.llm.quality_rules import fit_votes, score_quality

SCHEMA = "doc_id long, text string, kept string, pattern string"


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    uses = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if uses[run] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_counts_and_verdicts(spark, prose):
    clean = [" ".join(prose(s, 150)) for s in range(400)]
    # Texts damaged on purpose, to be rejected.
    symbols = [" ".join(w + "%%%" for w in prose(s, 150)) for s in range(500, 530)]
    shouting = [(" ".join(prose(s, 30)) + "!! ").upper() * 6 for s in range(600, 630)]
    odd = [None, "", " \n\t\n", "é", "a\na\n a\na", "x y z x y z", "a\x0bb\x0cc\r\nd", "word " * 30000,
           "same line here\n" * 80, "ação ümläut 漢字 𝒳 " * 5, clean[0]]
    rows = list(enumerate(clean + symbols + shouting + odd))
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in rows] + [(0, clean[0], "x", "y")], SCHEMA)
    got = score_quality(df).collect()
    assert len(got) == len(rows) + 1
    texts = dict(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain_counts(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
        assert 0 <= r.posterior <= 1
    kept = {r.doc_id for r in got if r.kept}
    assert kept == {*range(400), len(rows) - 1}


def test_empty_table(spark):
    assert score_quality(spark.createDataFrame([], SCHEMA)).count() == 0


def test_vote_model_finds_reliable_rules():
    """Votes drawn for a known truth: two good rules outweigh three that guess."""
    rng = np.random.default_rng(5)
    truth = rng.random(20000) < 0.8
    right = [0.95, 0.9, 0.85, 0.55, 0.5]
    votes = [np.where(rng.random(len(truth)) < p, truth, ~truth) * 2 - 1 for p in right]
    rows = list(zip(*(v.tolist() for v in votes)))
    posterior = fit_votes(Counter(rows))
    accuracy = np.mean([(posterior[r] >= 0.5) == t for r, t in zip(rows, truth)])
    majority = np.mean([(sum(r) > 0) == t for r, t in zip(rows, truth)])
    assert accuracy > 0.94 and accuracy > majority
    assert fit_votes({}) == {}
