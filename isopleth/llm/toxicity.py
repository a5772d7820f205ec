"""Scoring toxicity with a factorization machine over hashed terms (Rendle, 2010).

Besides a weight, every term has a short vector, and each pair of terms in a text adds the dot
product of its vectors. The model can thus learn that an insult and the name of a group are toxic
together though harmless apart, which no sum of weights can express. All pairs are summed in time
linear in the text.

The model is fitted on a bounded sample and has a fixed size. Scoring is one pass with no shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from isopleth.llm.frames import spread
from isopleth.llm.kernels import arrays
from isopleth.llm.kernels.words import ALPHANUMERIC, hash_slices, split_words
from isopleth.llm.sampling import collect_balanced_sample

_HASH_BITS = 22
_STEM_BYTES = 4
_MAX_TEXT_BYTES_PER_CHUNK = 2**19
# The G statistic from which a term's link with the label starts to count as more than chance.
_SIGNIFICANCE_THRESHOLD = 15.0
# Salient terms start with this weight, so that one counts even if others explain the sample.
_PRIOR_WEIGHT = 3


class ToxicityModel(NamedTuple):
    """The parameters of the terms that training saw, one row each."""

    terms: np.ndarray  # Sorted hash buckets.
    salience: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: np.ndarray


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 12_000,
    max_bytes: int = 24 * 2**20,
    rank: int = 4,
    steps: int = 800,
    seed: int = 0,
) -> ToxicityModel:
    """Learn ``toxic`` (0 or 1) from the texts of the labelled ``doc_id``s.

    At most ``max_rows`` texts and ``max_bytes`` are used. Null labels and ids are ignored, and of
    conflicting labels the toxic one counts. Without labels every text scores 0.5. ``rank`` is the
    length of the terms' vectors; with 0 the model is a logistic regression.
    """
    verdicts = labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("boolean")).alias("label")
    )
    sample = collect_balanced_sample(docs, verdicts, max_rows, max_bytes)
    toxic = np.array(sample["label"].to_pylist(), bool)
    parts = map(hashed_terms, _chunk_texts(sample["text"].combine_chunks()))
    terms, counts = map(np.concatenate, zip(*parts, strict=True))

    in_toxic = np.repeat(toxic, counts)
    sides = terms[in_toxic], terms[~in_toxic]
    seen = np.stack(
        [np.bincount(side, minlength=2**_HASH_BITS).astype("i4") for side in sides]
    )
    kept = np.flatnonzero(seen.sum(axis=0) > 1)
    random = np.random.default_rng(seed)
    salience = _compute_salience(
        seen[:, kept], np.array([[toxic.sum()], [(~toxic).sum()]])
    )
    model = ToxicityModel(
        kept,
        salience,
        _PRIOR_WEIGHT * salience,
        random.normal(0, 0.03, (len(kept), rank)).astype(np.float32),
        np.log([(toxic.sum() + 1) / ((~toxic).sum() + 1)]),
    )
    if len(toxic):
        # The sample favours the rarer label, and this restores the true odds.
        importance = (
            sample["population"].to_numpy() / np.bincount(toxic)[toxic.astype(int)]
        )
        rows, counts = _lookup_known_terms(_build_term_index(model), terms, counts)
        _fit_adagrad(
            model, rows, counts, toxic, importance / importance.mean(), steps, random
        )
    return model


def add_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, from 0 to 1, for the whole text. A null or empty text scores the bias."""
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def probabilities(texts: pa.Array) -> pa.Array:
        fitted = ToxicityModel(*shared.value)
        table = _build_term_index(fitted)
        found = [
            _forward_pass(fitted, *_lookup_known_terms(table, *hashed_terms(t)))[0]
            for t in _chunk_texts(texts)
        ]
        return pa.array(np.concatenate(found))

    # Marked like this, the score is not computed again for each later use of it.
    score = arrow_udf(probabilities, "double").asNondeterministic()
    return spread(docs).withColumn("toxicity", score("text"))


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of each text, end to end, and their numbers.

    Terms are the words and their stems, by which unseen forms of a word are recognised.
    """
    words = split_words(texts, ALPHANUMERIC)
    owners = arrays.lengths_to_run_ids(words.counts)
    long = words.ends - words.starts > _STEM_BYTES
    stems = ~hash_slices(
        words.data, words.starts[long], np.full(long.sum(), _STEM_BYTES)
    )
    buckets = (
        np.concatenate([words.hashes(), stems]) >> np.uint64(64 - _HASH_BITS)
    ).view(np.int64)
    pairs = np.sort(np.concatenate([owners, owners[long]]) << 32 | buckets)
    pairs = pairs[arrays.mark_run_starts(pairs)]
    return pairs.astype(np.int32), np.bincount(pairs >> 32, minlength=len(texts))


def _chunk_texts(texts: pa.Array) -> list[pa.Array]:
    batch = pa.record_batch({"text": texts})
    return [
        part["text"]
        for part in arrays.split_by_bytes([batch], "text", _MAX_TEXT_BYTES_PER_CHUNK)
    ] or [texts]


def _build_term_index(model: ToxicityModel) -> np.ndarray:
    table = np.full(2**_HASH_BITS, -1, np.int32)
    table[model.terms] = np.arange(len(model.terms))
    return table


def _lookup_known_terms(
    table: np.ndarray, terms: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    rows = table[terms]
    known = np.flatnonzero(rows >= 0)
    return rows[known], np.diff(
        np.searchsorted(known, arrays.lengths_to_offsets(counts))
    )


def _compute_salience(seen: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """From 0 to 1, how surely each term is more common in toxic texts than in others."""
    observed = np.stack([seen, texts - seen])
    expected = observed.sum(axis=1, keepdims=True) * texts / max(texts.sum(), 1)
    g = 2 * (observed * np.log((observed + 1e-9) / (expected + 1e-9))).sum(axis=(0, 1))
    rates = (seen + 0.5) / (texts + 1)
    excess = np.maximum(1 - rates[1] / rates[0], 0)
    return (np.clip(g / _SIGNIFICANCE_THRESHOLD - 0.6, 0, 1) * excess**4).astype(
        np.float32
    )


def _forward_pass(
    model: ToxicityModel, rows: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Each text's probability, and the intermediate values that its gradient needs.

    A term's value shrinks with the length of the text, so that thousands of harmless words add no
    noise. Salient terms keep theirs, so that one insult counts in a text of any length.
    """
    owners = arrays.lengths_to_run_ids(counts)
    values = model.salience[rows] + np.repeat(
        np.maximum(counts, 1) ** -0.5, counts
    ).astype("f4")
    vectors = model.factors.take(rows, axis=0) * values[:, None]
    sums = np.zeros((len(counts), vectors.shape[1]), np.float32)
    sums[counts > 0] = np.add.reduceat(
        vectors, arrays.lengths_to_offsets(counts)[:-1][counts > 0]
    )
    single = model.weights[rows] * values - np.einsum("ij,ij->i", vectors, vectors) / 2
    logits = (
        model.bias
        + np.bincount(owners, single, len(counts))
        + (sums**2).sum(axis=1) / 2
    )
    return (1 + np.tanh(logits / 2)) / 2, values, vectors, sums


def _fit_adagrad(
    model, rows, counts, toxic, importance, steps, random, rate=0.1, decay=1e-3
) -> None:
    """Minimise the log loss in place, by AdaGrad on random batches of texts."""
    starts = arrays.lengths_to_offsets(counts)
    parameters = [model.weights, *model.factors.T]
    squares = np.full((len(parameters), len(model.terms)), 0.1, np.float32)
    for step in range(steps):
        batch = random.integers(len(counts), size=32)
        used = rows[arrays.ranges(starts[batch], counts[batch])]
        predicted, values, vectors, sums = _forward_pass(model, used, counts[batch])
        errors = (predicted - toxic[batch]) * importance[batch]
        pull = np.repeat(errors, counts[batch]) * values
        slopes = [pull, *(pull * (np.repeat(sums, counts[batch], axis=0) - vectors).T)]
        touched, numbers = np.unique(used, return_inverse=True)
        for parameter, square, slope in zip(parameters, squares, slopes, strict=True):
            gradient = np.bincount(numbers, slope) + decay * parameter[touched]
            square[touched] += gradient**2
            parameter[touched] -= rate * gradient / np.sqrt(square[touched])
        model.bias[0] -= rate * errors.sum() / np.sqrt(32 * (step + 1))
