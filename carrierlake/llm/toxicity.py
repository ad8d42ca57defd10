"""Toxicity of texts by a weighted grammar of abusive clauses.

Insults are found by the beginnings of words, so inflected forms count too. Besides a short
list of known insults, such stems are learned from labelled texts: beginnings that
stand in toxic texts far more often than chance allows. Only clauses with a hit
are read by the grammar (:mod:`carrierlake.llm.clause_grammar`), which weakens negated and
reported insults, strengthens those aimed at somebody and finds threats. A text's
score follows from the weight of its clauses and their share of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierlake.llm.clause_grammar import HARM, INSULTS, WORDS, clause_weight
from carrierlake.llm.stored import store, with_tasks_importing
from carrierlake.llm.texts import Chunk, as_long, chunks, mix, windows

STEMS = (4, 5, 6, 8)  # bytes of a word's beginning
KNOWN_WEIGHT = 4.0
# Toxic texts that must hold a stem before it counts, and how far beyond chance (natural logarithm).
LEAST_TEXTS = 4
LEAST_SURPRISE = 9.0
# Without labels: bias, and weights of a text's evidence and of its density.
PRIOR = np.array([-3.0, 1.5, 0.5])

_LETTER = np.zeros(256, dtype=bool)
_LETTER[97:123] = _LETTER[128:] = True
_CLAUSE_END = np.zeros(256, dtype=bool)
_CLAUSE_END[list(b".!?;:\n")] = True


@dataclass
class Model:
    """Sorted stem hashes with their weights, and the coefficients of the score."""
    stems: np.ndarray
    weights: np.ndarray
    coefficients: np.ndarray


def _lower(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(column.cast(pa.large_string()))


def _stems(chunk: Chunk, starts: np.ndarray, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each stem length, the words that are long enough and the hashes of their beginnings."""
    for n in STEMS:
        long_enough = np.flatnonzero(ends - starts >= n)
        yield long_enough, mix(chunk.hashes(starts[long_enough], starts[long_enough] + n) + np.uint64(n))


def stem_hash(word: str) -> int:
    """The hash of the longest stem of a word."""
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    bounds = np.array([0, len(data)])
    return [int(hashes[0]) for _, hashes in _stems(Chunk(0, data, bounds), bounds[:1], bounds[1:]) if len(hashes)][-1]


def known_stems() -> dict[int, float]:
    """Stems of the known insults; those of threatening verbs have no weight of their own."""
    return ({stem_hash(word): 0.0 for word in WORDS[HARM].split()}
            | {stem_hash(word): KNOWN_WEIGHT for word in INSULTS.split()})


def evidence(chunk: Chunk, stems: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per text of a lower-cased chunk: the weight of its clauses, and that weight per hundred words."""
    starts, ends = chunk.spans(_LETTER[chunk.data])
    found = np.full(len(starts), -1.0)
    for words, hashes in _stems(chunk, starts, ends):
        at = np.minimum(np.searchsorted(stems, hashes), len(stems) - 1)
        hit = stems[at] == hashes
        found[words[hit]] = np.maximum(found[words[hit]], weights[at[hit]])
    ended = np.zeros(len(chunk.data) + 1, dtype=np.int64)
    np.cumsum(_CLAUSE_END[chunk.data], out=ended[1:])
    owners = chunk.owner(starts)
    clause = ended[starts] + owners
    total = np.zeros(chunk.rows)
    hits = np.flatnonzero(found >= 0)
    for number in np.unique(clause[hits]):
        first, last = np.searchsorted(clause, [number, number + 1])
        inside = {int(k) - first: float(found[k]) for k in hits[slice(*np.searchsorted(hits, [first, last]))]}
        words = [chunk.data[a:b].tobytes() for a, b in zip(starts[first:last], ends[first:last])]
        total[owners[first]] += clause_weight(words, inside)
    words = np.bincount(owners, minlength=chunk.rows)
    return np.stack([total, 100 * total / np.maximum(words, 1)], axis=1)


def _probability(seen: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    odds = coefficients[0] + np.log1p(seen) @ coefficients[1:]
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def _with_family(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest hash of a text's five-word runs, which near copies mostly share."""
    for batch in batches:
        families = [np.zeros(0, np.uint64)]
        for chunk in chunks(batch.column("text")):
            starts, ends = chunk.words()
            owners = chunk.owner(starts)
            runs, first = windows(chunk.hashes(starts, ends), owners, 5)
            family = mix(chunk.hashes(chunk.bounds[:-1], chunk.bounds[1:]))
            if len(first):
                heads = np.flatnonzero(np.diff(owners[first], prepend=-1))
                family[owners[first][heads]] = np.minimum.reduceat(runs, heads)
            families.append(family)
        yield pa.RecordBatch.from_arrays([batch.column("label"), batch.column("text"), as_long(np.concatenate(families))],
                                         names=["label", "text", "family"])


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and other texts hold each stem; stem 0 counts the texts."""
    for batch in batches:
        labels, row = batch.column("label").to_numpy(), 0
        for chunk in chunks(_lower(batch.column("text"))):
            toxic = labels[row:row + chunk.rows] == 1
            row += chunk.rows
            starts, ends = chunk.spans(_LETTER[chunk.data])
            owners = chunk.owner(starts)
            found = [(owners[words], hashes) for words, hashes in _stems(chunk, starts, ends)]
            found.append((np.arange(chunk.rows), np.zeros(chunk.rows, np.uint64)))
            texts, hashes = (np.concatenate(part) for part in zip(*found))
            _, once = np.unique(mix(hashes + texts.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
            stems, place = np.unique(hashes[once], return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [as_long(stems), pa.array(np.bincount(place, toxic[texts[once]], len(stems)).astype(np.int64)),
                 pa.array(np.bincount(place, ~toxic[texts[once]], len(stems)).astype(np.int64))],
                names=["stem", "toxic", "other"])


def learn(docs: DataFrame, labels: DataFrame, sample: int = 20000) -> Model:
    """Learn stems and coefficients from ``labels`` (``doc_id, label``; 1 is toxic) of at most ``sample`` texts.

    The sample takes the rows whose hashed ``doc_id`` is smallest, so it is the same in every run. Near
    copies count once. Three quarters of the texts give the stems, the others the
    coefficients. Null labels and null texts are left out. Without usable labels, the
    known insults and fixed coefficients are used.
    """
    chosen = (labels.where("label is not null and doc_id is not null").select("doc_id", "label").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    texts = (with_tasks_importing(docs).where("text is not null").select("doc_id", "text")
             .join(F.broadcast(chosen), "doc_id").selectExpr("int(label) as label", "text")
             .mapInArrow(_with_family, "label int, text string, family long").dropDuplicates(["family", "label"]))
    texts = store(texts, "labelled-texts")
    to_fit = F.pmod("family", F.lit(4)) == 0
    known = known_stems()
    counts = (texts.where(~to_fit).select("label", "text")
              .mapInArrow(_stem_counts, "stem long, toxic long, other long")
              .groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
              .where((F.col("stem") == 0) | ((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") >= F.col("other")))
                     | F.col("stem").isin([h - (1 << 64) if h >> 63 else h for h in known]))
              .toArrow())
    stems, weights = _weigh(*(counts.column(c).to_numpy() for c in ("stem", "toxic", "other")), known)
    shared = docs.sparkSession.sparkContext.broadcast((stems, weights))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = np.concatenate([np.zeros((0, 2)), *(evidence(chunk, *shared.value)
                                                       for chunk in chunks(_lower(batch.column("text"))))])
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(seen[:, 0]), pa.array(seen[:, 1])],
                                             names=["label", "weight", "density"])

    held = (texts.where(to_fit).select("label", "text")
            .mapInArrow(measured, "label int, weight double, density double").toArrow())
    seen = np.stack([held.column("weight").to_numpy(), held.column("density").to_numpy()], axis=1)
    return Model(stems, weights, _coefficients(seen, held.column("label").to_numpy() == 1))


def _weigh(stems: np.ndarray, toxic: np.ndarray, other: np.ndarray,
           known: dict[int, float]) -> tuple[np.ndarray, np.ndarray]:
    """Stems that tell toxic texts from others beyond chance, with their log-odds, and the known ones."""
    stems = stems.view(np.uint64)
    texts = stems == 0
    all_toxic, all_other = toxic[texts].sum() + 0.5, other[texts].sum() + 0.5
    share, usual = toxic / np.maximum(toxic + other, 1), all_toxic / (all_toxic + all_other)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = np.nan_to_num(toxic * np.log(share / usual)) + np.nan_to_num(other * np.log((1 - share) / (1 - usual)))
    odds = np.log((toxic + 0.5) / (other + 0.5) * all_other / all_toxic)
    result = dict(known)
    for stem, weight, clear in zip(stems[~texts].tolist(), odds[~texts], (surprise >= LEAST_SURPRISE)[~texts]):
        if clear and known.get(stem) != 0:
            result[stem] = max(float(weight), 0.0)
    order = sorted(result)
    return np.array(order, dtype=np.uint64), np.array([result[stem] for stem in order])


def _coefficients(seen: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression on the logarithms of evidence and density, held near the fixed coefficients."""
    table = np.column_stack([np.ones(len(seen)), np.log1p(seen)])
    result = PRIOR.copy()
    for _ in range(30):  # Newton's method
        chance = 1 / (1 + np.exp(-np.clip(table @ result, -30, 30)))
        slope = table.T @ (toxic - chance) - (result - PRIOR)
        curve = (table * (chance * (1 - chance))[:, None]).T @ table + np.eye(3)
        result = result + np.linalg.solve(curve, slope)
    return result


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """Return ``doc_id, score`` for every row of ``docs``: the probability that its text is toxic.

    A null, empty or wordless text has no evidence and gets the lowest score. Equal texts get
    equal scores; an empty table gives an empty result, and further columns are ignored.
    """
    shared = with_tasks_importing(docs).sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            scores = [np.zeros(0)]
            for chunk in chunks(_lower(batch.column("text"))):
                scores.append(_probability(evidence(chunk, model.stems, model.weights), model.coefficients))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(scores))],
                                             names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, score double")
