"""Toxicity scores by a factorization machine over hashed terms.

A text is the set of its distinct words and of their stems (the first bytes of
longer words, which inflected forms share), letters A to Z compared without
case, each hashed to one of TERMS places. Every term has a weight and a short vector;
the product of two vectors is the weight of the pair, so an insult can count
for more beside the mention of a group than either does alone.

The model is fitted on at most SAMPLE_ROWS labelled texts, drawn by a hash of
their ids; every text is scored. Null, empty and wordless texts get the score
of a text without terms. Null labels are not learned from. Repeated rows are
scored alike. With no labelled text at all, every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wharf.llm.spans import SEPARATORS, Fingerprints, lists, map_texts, mix, words

TERMS = 1 << 18
RANK = 4
SAMPLE_ROWS = 16_000
STEM_BYTES = (4, 6)
MIN_TEXTS, MIN_DEVIATIONS = 8, 4.0
"""A term has a weight if that many texts of the sample hold it, and their share of label 1 lies that many standard errors off the sample's."""
PAIR_SHRINK = 2e-3
"""Terms that matter only in pairs have one too: those whose vectors outlast this shrinking in a first fit over all terms of MIN_TEXTS texts.

Set by threefold cross-validation within training texts, where it gave the lowest logistic loss."""
EPOCHS, BATCH_ROWS, STEP, SHRINK = 12, 256, 0.02, 2e-5
MIN_STEPS = 800
"""Small samples are gone through more often, until that many batches were learned from."""


class Model(NamedTuple):
    """bias, a weight for each term, and a vector for each term."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray


def text_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed terms of each text, and where each text's terms start, then the end."""
    starts, ends, firsts = words(data, offsets, SEPARATORS)
    prints, text = Fingerprints(data, fold=True), np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    parts = [text * TERMS + (prints.of(starts, ends) % np.uint64(TERMS)).astype(np.int64)]
    for size in STEM_BYTES:
        long = ends - starts > size
        stem = mix(prints.of(starts[long], starts[long] + size)) % np.uint64(TERMS)
        parts.append(text[long] * TERMS + stem.astype(np.int64))
    both = np.unique(np.concatenate(parts))
    return (both % TERMS).astype(np.int32), np.searchsorted(both // TERMS, np.arange(len(offsets)))


def _sums(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Sum of each text's rows of values."""
    total = np.concatenate([np.zeros((1, *values.shape[1:])), np.cumsum(values, axis=0, dtype=np.float64)])
    return total[begins[1:]] - total[begins[:-1]]


def margins(model: Model, terms: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The log-odds of each text, and the sum of its terms' vectors."""
    vectors = model.vectors[terms]
    together = _sums(vectors, begins)
    pairs = 0.5 * ((together**2).sum(axis=1) - _sums((vectors**2).sum(axis=1), begins))
    return model.bias + _sums(model.weights[terms], begins) + pairs, together


def probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -60, 60)))


def fit(terms: np.ndarray, begins: np.ndarray, labels: np.ndarray) -> Model:
    """Choose the terms that matter, alone or in pairs, and fit their weights and vectors."""
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3) if len(labels) else 0.5
    texts = np.bincount(terms, minlength=TERMS)
    toxic = np.bincount(terms, np.repeat(labels, np.diff(begins)), TERMS)
    often = texts >= MIN_TEXTS
    alone = np.abs(toxic - share * texts) >= MIN_DEVIATIONS * np.sqrt(share * (1 - share) * texts)
    paired = _fitted(terms, begins, labels, share, often, PAIR_SHRINK).vectors.any(axis=1)
    return _fitted(terms, begins, labels, share, often & (alone | paired), SHRINK)


def _fitted(terms: np.ndarray, begins: np.ndarray, labels: np.ndarray, share: float, known: np.ndarray, shrink: float) -> Model:
    """Fit the known terms by Adam on the logistic loss; the seed is fixed, so equal samples give equal models."""
    rng = np.random.default_rng(11)
    place = np.cumsum(known) - 1
    params = np.zeros((int(known.sum()), RANK + 1))
    params[:, 1:] = rng.normal(0, 0.01, (len(params), RANK))
    bias, moments, squares, steps = float(np.log(share / (1 - share))), np.zeros_like(params), np.zeros_like(params), 0
    mask = known[terms]
    counts = np.diff(np.concatenate([[0], np.cumsum(mask)])[begins])
    terms, begins = place[terms[mask]], np.concatenate([[0], np.cumsum(counts)])
    n_batches = -(-len(labels) // BATCH_ROWS)
    for _ in range(max(EPOCHS, MIN_STEPS // n_batches) if len(params) else 0):
        for rows in np.array_split(rng.permutation(len(labels)), n_batches):
            sizes = counts[rows]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            own = terms[np.arange(ends[-1]) + np.repeat(begins[rows] - ends[:-1], sizes)]
            margin, together = margins(Model(bias, params[:, 0], params[:, 1:]), own, ends)
            error = (probability(margin) - labels[rows]) / len(rows)
            each = np.repeat(error, sizes)
            slope = np.empty_like(params)
            slope[:, 0] = np.bincount(own, each, len(params))
            weighted = np.repeat(together, sizes, axis=0) - params[own, 1:]
            for f in range(RANK):
                slope[:, f + 1] = np.bincount(own, each * weighted[:, f], len(params))
            steps += 1
            moments += 0.1 * (slope - moments)
            squares += 0.001 * (slope**2 - squares)
            params -= STEP * (moments / (1 - 0.9**steps)) / (np.sqrt(squares / (1 - 0.999**steps)) + 1e-6)
            params = np.sign(params) * np.maximum(np.abs(params) - shrink, 0)
            bias -= 10 * STEP * error.sum()
    model = Model(bias, np.zeros(TERMS), np.zeros((TERMS, RANK)))
    model.weights[known], model.vectors[known] = params[:, 0], params[:, 1:]
    return model


def train(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> Model:
    """Fit on the rows of labelled that have a label, or on a sample of about SAMPLE_ROWS of them."""
    labelled = labelled.where(F.col(label_col).isNotNull())
    per_million = 1_000_000 * SAMPLE_ROWS // max(labelled.count(), SAMPLE_ROWS)
    sample = labelled.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < per_million)
    sample = sample.select(F.col(label_col).cast("int").alias("label"), F.col(text_col).alias("text"))

    def work(keys: pa.Array, data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([keys, lists(*text_terms(data, offsets))], ["label", "terms"])

    rows = map_texts(sample, work, "label {id}, terms array<int>", "label", "text").toArrow().combine_chunks()
    if not rows.num_rows:
        return fit(np.zeros(0, np.int32), np.zeros(1, np.int64), np.zeros(0))
    terms = rows["terms"].combine_chunks()
    terms = terms.chunk(0) if isinstance(terms, pa.ChunkedArray) else terms
    return fit(terms.flatten().to_numpy(), terms.offsets.to_numpy() - terms.offsets[0].as_py(), rows["label"].to_numpy().astype(float))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column and ``score``, the probability from 0 to 1 that a text is toxic."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def work(keys: pa.Array, data: np.ndarray, offsets: np.ndarray) -> Iterator[pa.RecordBatch]:
        margin, _ = margins(sent.value, *text_terms(data, offsets))
        yield pa.RecordBatch.from_arrays([keys, pa.array(probability(margin))], [id_col, "score"])

    return map_texts(docs, work, f"`{id_col}` {{id}}, score double", id_col, text_col)
