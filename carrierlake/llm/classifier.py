"""Text quality classifier on hashed word and character n-gram vectors.

A text's features are its words and the runs of three and four bytes inside words,
hashed into buckets. Each bucket has a learned vector; the mean over a text's
features goes through a softmax over the labels. Vectors and softmax weights are
trained together by stochastic gradient descent in numpy on a bounded sample of
labelled texts. As everything between a feature and its class score is
linear, scoring needs one number per bucket.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carrierlake.llm.stored import with_tasks_importing
from carrierlake.llm.texts import IS_SPACE, Chunk, chunks, mix

BUCKETS = 1 << 18
DIMENSIONS = 8
CHARACTER_RUNS = (3, 4)


@dataclass
class Model:
    """Score of a text: ``sigmoid(bias + mean of bucket_scores over its features)``."""
    bucket_scores: np.ndarray
    bias: float


def features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of a chunk's texts, and the text of each."""
    starts, ends = chunk.words()
    found, owners = [chunk.hashes(starts, ends)], [chunk.owner(starts)]
    inside = np.zeros(len(chunk.data) + 1, dtype=np.int64)
    np.cumsum(~IS_SPACE[chunk.data], out=inside[1:])
    text_of = np.repeat(np.arange(chunk.rows), np.diff(chunk.bounds))
    for n in CHARACTER_RUNS:
        first = np.flatnonzero((inside[n:] - inside[:-n] == n) & (text_of[:len(text_of) - n + 1] == text_of[n - 1:])
                               ) if len(chunk.data) >= n else np.zeros(0, np.int64)
        found.append(mix(chunk.hashes(first, first + n) + np.uint64(n)))
        owners.append(text_of[first])
    return (np.concatenate(found) & np.uint64(BUCKETS - 1)).astype(np.int64), np.concatenate(owners)


def train(docs: DataFrame, labels: DataFrame, sample: int = 4000, epochs: int = 12, seed: int = 1) -> Model:
    """Fit a model to ``labels`` (``doc_id, label``; 0 or 1) on at most ``sample`` labelled texts.

    The sample takes the rows whose hashed ``doc_id`` is smallest, so it is the same in
    every run. Null labels are left out. With labels of one kind only, every
    text gets that label's share as its score.
    """
    chosen = (labels.where("label is not null and doc_id is not null").select("doc_id", "label").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(sample))
    rows = (with_tasks_importing(docs).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "label", "text")
            .mapInArrow(_counted, "doc_id long, label int, buckets array<int>, share array<float>")
            .toArrow().sort_by("doc_id"))
    texts = [(r["label"], np.array(r["buckets"], np.int64), np.array(r["share"], np.float32))
             for r in rows.to_pylist() if r["buckets"]]
    return _descend(texts, epochs, np.random.default_rng(seed))


def _counted(batches):
    for batch in batches:
        buckets, shares = [], []
        for chunk in chunks(batch.column("text")):
            found, owners = features(chunk)
            order = np.argsort(owners, kind="stable")
            bounds = np.searchsorted(owners[order], np.arange(chunk.rows + 1))
            for lo, hi in zip(bounds, bounds[1:]):
                distinct, uses = np.unique(found[order[lo:hi]], return_counts=True)
                buckets.append(distinct.astype(np.int32))
                shares.append((uses / max(hi - lo, 1)).astype(np.float32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label").cast(pa.int32()), pa.array(buckets, pa.list_(pa.int32())),
             pa.array(shares, pa.list_(pa.float32()))], names=["doc_id", "label", "buckets", "share"])


def _descend(texts: list[tuple[int, np.ndarray, np.ndarray]], epochs: int, rng: np.random.Generator) -> Model:
    share = (sum(label for label, *_ in texts) + 1) / (len(texts) + 2)
    bias = np.array([0.0, np.log(share / (1 - share))])
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = rng.normal(0, 0.5, (DIMENSIONS, 2))
    if 0 < sum(label for label, *_ in texts) < len(texts):
        steps, step = epochs * len(texts), 0
        for _ in range(epochs):
            for k in rng.permutation(len(texts)):
                label, buckets, part = texts[k]
                rate = 1 - step / steps
                step += 1
                mean = part @ vectors[buckets]
                odds = mean @ weights + bias
                error = np.exp(odds - odds.max())
                error /= error.sum()
                error[label] -= 1
                pull = weights @ error
                weights -= 0.1 * rate * np.outer(mean, error)
                bias -= 0.05 * rate * error
                # A feature's share of a text is small, so its vector moves at a larger rate.
                vectors[buckets] -= (20 * rate * part)[:, None] * pull.astype(np.float32)
    else:
        weights[:] = 0
    return Model((vectors @ (weights[:, 1] - weights[:, 0])).astype(np.float32), float(bias[1] - bias[0]))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Return ``doc_id, score`` for every row: the probability of label 1.

    A null, empty or blank text has no features and gets the score of the bias.
    """
    shared = with_tasks_importing(docs).sparkSession.sparkContext.broadcast(model)

    def scan(batches):
        table, bias = shared.value.bucket_scores, shared.value.bias
        for batch in batches:
            odds = [np.zeros(0)]
            for chunk in chunks(batch.column("text")):
                found, owners = features(chunk)
                total = np.bincount(owners, weights=table[found], minlength=chunk.rows)
                odds.append(bias + total / np.maximum(np.bincount(owners, minlength=chunk.rows), 1))
            chance = 1 / (1 + np.exp(-np.clip(np.concatenate(odds), -500, 500)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(chance)], names=["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(scan, "doc_id long, score double")
