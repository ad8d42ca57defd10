"""Quality filtering by weak supervision.

Simple rules look at word, symbol, line and repetition figures of a text. Each
rule votes that the text is good, votes that it is bad, or abstains. No rule has
to be right: expectation-maximisation over all documents estimates how often
each rule gives each vote on good and on bad texts, and from that the
probability that a text with these votes is good. That posterior decides, so
one failed rule alone does not remove a document.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carrierlake.llm.stored import store, with_tasks_importing
from carrierlake.llm.texts import IS_SPACE, chunks, windows

GOOD, ABSTAIN, BAD = 1, 0, -1

#: Rule, figure of the text, votes good up to, votes bad from (between them it abstains).
RULES = (
    ("few symbols", "symbol_share", 0.02, 0.15),
    ("words free of symbols", "marked_word_share", 0.02, 0.30),
    ("few repeated phrases", "repeat_share", 0.15, 0.45),
    ("few repeated lines", "dup_line_share", 0.10, 0.40),
    ("mostly lower case", "capital_share", 0.15, 0.50),
    ("varied words", "top_word_share", 0.20, 0.35),
    ("words have letters", "no_letter_share", 0.10, 0.30),
    ("words of usual length", "length_offset", 3.5, 7.0),
)

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[np.frombuffer(b"#*$%&|<>", dtype=np.uint8)] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_LETTER = np.zeros(256, dtype=bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def score_quality(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, counts, verdicts and posterior of every row of ``docs``.

    ``n_words`` counts runs of characters other than white space, ``word_chars``
    their characters, ``n_symbols`` the characters ``#*$%&|<>``, ``n_dup_lines``
    the lines with a word that equal an earlier line, and ``n_repeat_words`` the
    words in a three-word run that occurs at least twice. ``base_failed`` marks texts
    of under 50 words or with over half of the words repeated. ``posterior`` is the
    estimated probability of good quality, and ``kept`` holds when the base rules
    pass and the posterior is at least one half. A null text counts as empty, so it
    is not kept. Repeated rows are kept apart; an empty table gives an empty result.
    """
    judged = _judged(docs, F.col("doc_id"))
    return judged.select(F.col("carried").alias("doc_id"), *[f"figures.{c}" for c in COUNTS],
                         "base_failed", "kept", "posterior")


def drop_poor_quality(docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose text ``score_quality`` keeps, with all columns."""
    return _judged(docs, F.struct("*")).where("kept").select("carried.*")


def _judged(docs: DataFrame, carried: Column) -> DataFrame:
    """``carried`` of every row with the text's figures and verdicts."""
    figures = F.arrow_udf(_figures_of, ", ".join(f"{c} long" for c in COUNTS) + ", pattern int")
    counted = store(with_tasks_importing(docs).select(carried.alias("carried"), figures("text").alias("figures")),
                    "quality-votes")
    patterns = counted.groupBy("figures.pattern").count().collect()  # at most 3 ** len(RULES) rows
    posteriors = fit_votes({_votes(r["pattern"]): r["count"] for r in patterns})
    table = docs.sparkSession.createDataFrame(
        [(r["pattern"], float(posteriors[_votes(r["pattern"])])) for r in patterns], "pattern int, posterior double")
    failed = F.expr("figures.n_words < 50 or 100 * figures.n_repeat_words > 50 * figures.n_words")
    return (counted.join(F.broadcast(table), F.col("figures.pattern") == F.col("pattern"))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("posterior") >= 0.5)))


def fit_votes(counts: dict[tuple[int, ...], int], rounds: int = 200) -> dict[tuple[int, ...], float]:
    """Posterior of good quality for each pattern of votes, by expectation-maximisation.

    ``counts`` says how many texts gave each pattern. The search starts from
    doubting every text with a bad vote; the data then tell which rules deserve it.
    Rates are smoothed towards rules that are right more often than wrong, so a
    vote that is hardly ever given cannot settle a case alone. Without any texts
    the result is empty.
    """
    if not counts:
        return {}
    votes = np.array(list(counts), dtype=int)
    weight = np.array(list(counts.values()), dtype=float)
    total = weight.sum()
    good = np.where((votes == BAD).any(axis=1), 0.2, 0.9)
    belief = {GOOD: (0.6, 0.2), ABSTAIN: (0.2, 0.2), BAD: (0.2, 0.6)}
    strength = 1 + 0.001 * total
    for _ in range(rounds):
        prior = (weight @ good + 1) / (total + 2)
        odds = np.full(len(votes), np.log(prior / (1 - prior)))
        for rule, vote in itertools.product(range(votes.shape[1]), belief):
            given = votes[:, rule] == vote
            on_good = (weight @ (good * given) + strength * belief[vote][0]) / (weight @ good + strength)
            on_bad = (weight @ ((1 - good) * given) + strength * belief[vote][1]) / (weight @ (1 - good) + strength)
            odds += given * np.log(on_good / on_bad)
        new = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        if np.abs(new - good).max() < 1e-9:
            break
        good = new
    return dict(zip(counts, good))


def _votes(pattern: int) -> tuple[int, ...]:
    return tuple(pattern // 3 ** k % 3 - 1 for k in range(len(RULES)))


def _figures_of(texts: pa.Array) -> pa.Array:
    parts = [_figures(chunk) for chunk in chunks(texts)]
    columns = [np.concatenate([p[k] for p in parts]) if parts else np.zeros(0, np.int64)
               for k in range(len(COUNTS) + 1)]
    return pa.StructArray.from_arrays(
        [*(pa.array(x.astype(np.int64)) for x in columns[:-1]), pa.array(columns[-1].astype(np.int32))],
        names=[*COUNTS, "pattern"])


def _figures(chunk) -> list[np.ndarray]:
    """The counts and the pattern of votes of each text of a chunk."""
    data, rows = chunk.data, chunk.rows
    starts, ends = chunk.words()
    owners = chunk.owner(starts)
    per_text = lambda who: np.bincount(who, minlength=rows)
    n_words = per_text(owners)
    word_chars = chunk.per_text(~IS_SPACE[data] & ((data & 0xC0) != 0x80))
    n_symbols = chunk.per_text(SYMBOLS[data])
    words = chunk.hashes(starts, ends)

    runs, first = windows(words, owners, 3)
    repeated = _repeated(runs, owners[first])[0]
    covered = np.zeros(len(words) + 3, dtype=np.int64)
    np.add.at(covered, first[repeated], 1)
    np.add.at(covered, first[repeated] + 3, -1)
    n_repeat = per_text(owners[np.cumsum(covered)[:len(words)] > 0])

    line_starts, line_ends = chunk.spans(data != 10)
    wordy = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[wordy], line_ends[wordy]
    line_owners = chunk.owner(line_starts)
    n_lines = per_text(line_owners)
    later = _repeated(chunk.hashes(line_starts, line_ends), line_owners)[1]
    n_dup = per_text(line_owners[later])

    letters = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(_LETTER[data], out=letters[1:])
    no_letter = per_text(owners[letters[ends] == letters[starts]])
    symbols = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum(SYMBOLS[data], out=symbols[1:])
    marked = per_text(owners[symbols[ends] > symbols[starts]])
    share = lambda part, whole: part / np.maximum(whole, 1)
    values = {
        "symbol_share": share(n_symbols, n_words),
        "marked_word_share": share(marked, n_words),
        "repeat_share": share(n_repeat, n_words),
        "dup_line_share": share(n_dup, n_lines),
        "capital_share": share(chunk.per_text(_CAPITAL[data]), chunk.per_text(_LETTER[data])),
        "top_word_share": share(_most_frequent(words, owners, rows), n_words),
        "no_letter_share": share(no_letter, n_words),
        "length_offset": np.abs(share(word_chars, n_words) - 6.0),
    }
    pattern = np.zeros(rows, dtype=np.int64)
    for k, (_, figure, good, bad) in enumerate(RULES):
        vote = np.where(values[figure] <= good, GOOD, np.where(values[figure] >= bad, BAD, ABSTAIN))
        pattern += (vote + 1) * 3 ** k
    return [n_words, word_chars, n_symbols, n_dup, n_repeat, pattern]


def _repeated(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of values found twice or more in their text: all of them, and all but the first."""
    order = np.lexsort((hashes, owners))
    same = (hashes[order][1:] == hashes[order][:-1]) & (owners[order][1:] == owners[order][:-1])
    again = np.append(False, same)[:len(order)]
    either = again | np.append(same, False)[:len(order)]
    return order[either], order[again]


def _most_frequent(words: np.ndarray, owners: np.ndarray, rows: int) -> np.ndarray:
    """Uses of the most frequent word of each text."""
    top = np.zeros(rows, dtype=np.int64)
    if len(words):
        order = np.lexsort((words, owners))
        w, o = words[order], owners[order]
        edge = np.flatnonzero(np.append(True, (w[1:] != w[:-1]) | (o[1:] != o[:-1])))
        np.maximum.at(top, o[edge], np.diff(np.append(edge, len(w))))
    return top
