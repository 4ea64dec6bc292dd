"""A linear toxicity classifier on character n-grams, scaled by naive Bayes ratios.

A text is the set of its character n-grams, hashed into a fixed number of
buckets.  Every bucket has a log-count ratio: how much more often it occurs in
toxic than in clean training texts.  The ratios scale the features of a logistic
regression, so rare but telling n-grams count at once and common ones hardly.

The model is learned on the driver from a sample of labelled texts whose size is
a parameter; scoring runs over all texts in parallel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: N-grams of these lengths, in bytes of lower-cased UTF-8; they may begin with the gap before a word.
LENGTHS = (3, 4, 5, 6)
BUCKETS = 1 << 18
#: Most labelled texts of each label that the model is learned from.
TRAINING_TEXTS = 2000
#: Texts that every bucket is taken to have been seen in already, in proportion to the labels.
SMOOTHING = 40.0
PENALTY = 0.01
STEPS = 120
#: Texts whose n-grams are looked at together while the model is learned.
BLOCK_TEXTS = 512
#: Texts scored at least this high count as toxic.
TOXIC_SCORE = 0.3

_RANDOM = np.random.default_rng(911)
_BYTES = _RANDOM.integers(1, 2**32, 256, dtype=np.uint64)
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTES[_GAPS] = 1
_PLACES = _RANDOM.integers(1, 2**63, max(LENGTHS), dtype=np.uint64) | np.uint64(1)


@dataclass(frozen=True)
class Model:
    """``weights`` of the buckets, the ratios included, and the intercept."""

    weights: np.ndarray
    intercept: float

    def score(self, features: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[features].sum() + self.intercept, -50, 50))))


def character_ngrams(text: str) -> np.ndarray:
    """The buckets of all n-grams within words, each once, ascending."""
    data = np.frombuffer(f" {text.lower()}".encode(), np.uint8)
    values, gap = _BYTES[data], _GAPS[data]
    found = np.zeros(BUCKETS, bool)
    total = values * _PLACES[0]
    whole = np.ones(len(data), bool)
    for length in range(2, max(LENGTHS) + 1):
        total = total[:-1] + values[length - 1 :] * _PLACES[length - 1]
        whole = whole[:-1] & ~gap[length - 1 :]
        if length in LENGTHS:
            found[(total[whole] * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - 18)] = True
    return np.flatnonzero(found).astype(np.uint32)


def learn(features: list[np.ndarray], toxic: np.ndarray) -> Model:
    """Fits the scaled logistic regression by accelerated gradient steps.

    Without texts of both labels nothing can be told apart, and every score is 0.
    """
    toxic = toxic.astype(bool)
    if toxic.all() or not toxic.any():
        return Model(np.zeros(BUCKETS), -50.0)
    blocks = []  # of texts, so that no array is as long as all n-grams together
    for at in range(0, len(features), BLOCK_TEXTS):
        part = features[at : at + BLOCK_TEXTS]
        blocks.append((slice(at, at + len(part)), np.concatenate(part), [len(found) for found in part]))
    counts = np.zeros((2, BUCKETS))
    for texts, flat, sizes in blocks:
        of_toxic = np.repeat(toxic[texts], sizes)
        counts += [np.bincount(flat[of_toxic], minlength=BUCKETS), np.bincount(flat[~of_toxic], minlength=BUCKETS)]
    shares = np.array([[toxic.mean()], [1 - toxic.mean()]])
    # An n-gram never seen has the same rate in both.
    ratio = np.subtract(*np.log((counts + SMOOTHING * shares) / (shares * len(toxic))))
    share = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())  # both labels weigh the same
    length = sum(share[texts] @ np.bincount(np.repeat(np.arange(len(n)), n), ratio[flat] ** 2, len(n)) for texts, flat, n in blocks)
    step = 4.0 / (length + 1)
    weights, ahead, intercept, ahead_intercept = np.zeros(BUCKETS), np.zeros(BUCKETS), 0.0, 0.0
    for n in range(1, STEPS + 1):
        scaled, slope, total = ahead * ratio, PENALTY * ahead / len(toxic), 0.0
        for texts, flat, sizes in blocks:
            margin = np.bincount(np.repeat(np.arange(len(sizes)), sizes), scaled[flat], len(sizes)) + ahead_intercept
            error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - toxic[texts]) * share[texts]
            slope += np.bincount(flat, np.repeat(error, sizes), BUCKETS) * ratio
            total += error.sum()
        new, new_intercept = ahead - step * slope, ahead_intercept - total
        momentum = (n - 1) / (n + 2)
        ahead = new + momentum * (new - weights)
        ahead_intercept = new_intercept + momentum * (new_intercept - intercept)
        weights, intercept = new, new_intercept
    return Model(weights * ratio, float(intercept))


def _ngrams_of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ngrams = [character_ngrams(text.as_py() or "").tobytes() for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("toxic"), pa.array(ngrams, pa.binary())], ["doc_id", "toxic", "ngrams"]
        )


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_TEXTS) -> Model:
    """Learns from the texts of ``labels`` (``doc_id, toxic``), at most ``most`` of each label.

    The sample is drawn by a hash of the id, so it is the same in every run.  Rows
    with a NULL id or label are left out; of documents with the same id one counts.
    """
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna()
    chosen = [labels.where(F.col("toxic") == side).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for side in (0, 1)]
    sample = F.broadcast(chosen[0].union(chosen[1]))  # at most twice ``most`` ids
    rows = (
        documents.select("doc_id", "text")
        .join(sample, "doc_id")
        .mapInArrow(_ngrams_of_batches, "doc_id long, toxic int, ngrams binary")
        .dropDuplicates(["doc_id"])
        .collect()
    )
    rows.sort(key=lambda row: row.doc_id)
    return learn([np.frombuffer(row.ngrams, np.uint32) for row in rows], np.array([row.toxic for row in rows]))


def _score_batches(model: Model, kept: bool) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            scores = [model.score(character_ngrams(text.as_py() or "")) for text in texts]
            if kept:
                yield batch.filter(pa.array([score < TOXIC_SCORE for score in scores], pa.bool_()))
            else:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return run


def score_documents(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, score`` of every row's whole text, from 0 to 1.

    NULL and empty texts get the score of a text without n-grams.  Repeated rows,
    repeated ids and NULL ids stay as rows of their own; other columns are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(
        _score_batches(model, False), documents.select("doc_id").schema.add("score", "double")
    )


def without_toxic(documents: DataFrame, model: Model) -> DataFrame:
    """The rows of ``documents`` that score below ``TOXIC_SCORE``, with all their columns.

    NULL and empty texts score as in ``score_documents``; repeated rows stay or go together.
    """
    return documents.mapInArrow(_score_batches(model, True), documents.schema)
