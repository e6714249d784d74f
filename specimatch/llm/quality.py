"""Document quality by a factorisation machine over hashed words and structure.

Features are the hashed words of a text (their share of the text's words), the
length that the document's metadata states (``n_chars``; the text's own where it
is missing) and statistics of its structure: lengths, shares of capitals,
symbols, digits and line breaks, and how many words repeat.  A factorisation machine scores single
features and their pairwise interactions; the sum-of-squares identity makes that
linear in the features.  It is trained on a bounded sample of labelled
documents; Spark tasks score every document.

Defined cases: a null text counts as empty and gets the score of a text without
words; where no label can be learnt, every document scores one half.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from specimatch.llm.common import labelled_sample

BUCKETS = 1024
#: Shares of a text's bytes: capitals, digits, line breaks, marks of prose, other symbols.
GROUPS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"\n", b".,;:'()-", b"!?\"#$%&*+/<=>@[\\]^_`{|}~"]
STRUCTURE = 4 + len(GROUPS)
_IN_GROUP = np.zeros((256, len(GROUPS)))
for _i, _group in enumerate(GROUPS):
    _IN_GROUP[list(_group), _i] = 1


def stated_length(docs: DataFrame) -> Column:
    """``n_chars`` of a document, or the length of its text where that is missing."""
    length = F.length(F.coalesce("text", F.lit(""))).cast("long")
    stated = "n_chars" in docs.columns and isinstance(docs.schema["n_chars"].dataType, IntegralType)
    return (F.coalesce(F.col("n_chars").cast("long"), length) if stated else length).alias("stated_length")


def features(text: str | None, stated: int) -> np.ndarray:
    """Metadata and structure statistics, then the share of the text's words in each hash bucket."""
    data = (text or "").encode("utf-8")
    words = data.lower().split()
    out = np.zeros(STRUCTURE + BUCKETS, np.float32)
    out[0] = math.log1p(max(0, stated)) / 12
    if not words:
        return out
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    out[1:4] = math.log1p(len(words)) / 10, min(1.0, len(data) / len(words) / 20), len(set(words)) / len(words)
    out[4:STRUCTURE] = np.sqrt(counts @ _IN_GROUP / len(data))
    hashed = np.fromiter(map(crc32, words), np.uint32, len(words)) % BUCKETS
    shares = np.bincount(hashed, minlength=BUCKETS)
    out[STRUCTURE:] = shares / np.sqrt((shares * shares).sum())
    return out


class FactorisationMachine(NamedTuple):
    """Bias, one weight and one row of factors for each feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, x: np.ndarray, squares: np.ndarray | None = None) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        squares = x * x if squares is None else squares
        pairs = (x @ self.factors) ** 2 - squares @ (self.factors ** 2)
        return 1 / (1 + np.exp(-np.clip(self.bias + x @ self.weights + pairs.sum(axis=1) / 2, -30, 30)))


def fit(x: np.ndarray, y: np.ndarray, factors: int = 4, steps: int = 150, rate: float = 0.05,
        decay: float = 1e-4, seed: int = 11) -> FactorisationMachine:
    """Full-batch Adam on the logistic loss."""
    if len(y) == 0:
        return FactorisationMachine(0.0, np.zeros(x.shape[1]), np.zeros((x.shape[1], 1)))
    start = np.random.default_rng(seed).normal(0, 0.05, (x.shape[1], factors))
    values = [np.zeros(1, np.float32), np.zeros(x.shape[1], np.float32), start.astype(np.float32)]
    mean = [np.zeros_like(v) for v in values]
    spread = [np.zeros_like(v) for v in values]
    squares = x * x
    for step in range(1, steps + 1):
        bias, w, v = values
        error = (FactorisationMachine(bias[0], w, v).score(x, squares) - y) / len(y)
        slopes = [error.sum(keepdims=True), x.T @ error + decay * w,
                  x.T @ (error[:, None] * (x @ v)) - v * (squares.T @ error)[:, None] + decay * v]
        for i, g in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * g
            spread[i] = 0.999 * spread[i] + 0.001 * g * g
            values[i] = (values[i] - rate * (mean[i] / (1 - 0.9 ** step)) / (
                np.sqrt(spread[i] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return FactorisationMachine(float(values[0][0]), values[1], values[2])


def train_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, fold: int = 2,
                  max_rows: int = 10_000) -> FactorisationMachine:
    """Fit on at most ``max_rows`` labelled documents outside the held-out fold.

    Tasks turn the sample's texts into features, so the driver holds
    ``max_rows`` feature rows of 4 kB and no text.
    """
    sample = labelled_sample(docs, labels, "quality", folds, fold, max_rows, stated_length(docs))
    vector = F.pandas_udf(lambda t, n: pd.Series([features(*x).tobytes() for x in zip(t, n)]), "binary")
    rows = sample.select("doc_id", "label", vector("text", "stated_length").alias("x")).toPandas().sort_values("doc_id")
    x = np.frombuffer(b"".join(rows["x"]), np.float32).reshape(-1, STRUCTURE + BUCKETS)
    return fit(x, rows["label"].to_numpy(np.float32))


def score_quality(docs: DataFrame, model: FactorisationMachine, column: str = "quality_score") -> DataFrame:
    """``docs`` with the probability that a document is good; it replaces a column of that name."""

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, lengths in batches:
            rows = list(zip(texts, lengths))
            parts = [model.score(np.stack([features(*x) for x in rows[i:i + 512]])) for i in range(0, len(rows), 512)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return docs.withColumn(column, score("text", stated_length(docs)))
