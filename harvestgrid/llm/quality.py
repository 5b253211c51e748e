"""Text quality by nearest-neighbour voting in a latent-semantic space.

The terms of a text are pairs of adjacent character classes (case, digits,
each punctuation mark) and repetitions of nearby words. A labelled sample gives
their weights and, by singular value decomposition, the latent space. Every
document is compared with all labelled vectors in blocks of exact cosine
products, and its nearest neighbours vote with their labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestgrid.llm.labels import labelled_sample
from harvestgrid.llm.shingles import text_slices, word_hashes
from harvestgrid.llm.stages import free_name
from harvestgrid.session import ship_package

#: Labelled documents to learn from at most; they and their vectors are broadcast.
SAMPLE = 4096
DIMENSIONS = 48
NEIGHBOURS = 15
SHARPNESS = 16
#: Documents scored at once: each takes a number for every term and every labelled vector, however short it is.
BLOCK = 128
ACCEPT = 0.3

CLASSES = 40
LAGS = (1, 2, 3, 4)
TERMS = CLASSES * CLASSES + 2 * len(LAGS)


def _character_classes() -> np.ndarray:
    kinds = np.full(256, 5)  # bytes of letters outside ASCII
    kinds[:128] = 6          # control characters
    kinds[97:123], kinds[65:91], kinds[48:58], kinds[32], kinds[10] = 0, 1, 2, 3, 4
    marks = [c for c in range(33, 127) if not chr(c).isalnum()]
    kinds[marks] = 7 + np.arange(len(marks))
    return kinds


_CLASS = _character_classes()


def term_shares(texts: pa.Array) -> Iterator[np.ndarray]:
    """For each slice of the column a (rows, TERMS) matrix of unit rows, or
    zero rows where a text is null or empty."""
    for _, data, offsets in text_slices(texts, BLOCK):
        rows = len(offsets) - 1
        row = np.repeat(np.arange(rows), np.diff(offsets))
        kind = _CLASS[data]
        inside = row[1:] == row[:-1]
        pairs = row[1:] * CLASSES**2 + kind[:-1] * CLASSES + kind[1:]
        out = [np.bincount(pairs[inside], minlength=rows * CLASSES**2).reshape(rows, -1)]
        words, begins = word_hashes(data, offsets)
        owner = np.repeat(np.arange(rows), np.diff(begins))
        for lag in LAGS:
            near = owner[lag:] == owner[:-lag]
            same = words[lag:] == words[:-lag]
            out += [np.bincount(owner[lag:][near & x], minlength=rows)[:, None] for x in (same, ~same)]
        shares = []
        for block in (out[0], np.hstack(out[1:])):
            total = block.sum(axis=1, keepdims=True)
            shares.append(np.sqrt(block / np.maximum(total, 1)))
        yield (np.hstack(shares) / np.sqrt(2)).astype(np.float32)


@dataclass
class Voters:
    """The fitted space and the labelled vectors in it."""
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def place(self, shares: np.ndarray) -> np.ndarray:
        latent = shares @ self.projection
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-12)

    def scores(self, shares: np.ndarray) -> np.ndarray:
        """Votes for label 1, from 0 to 1. A text without terms gets the share
        of label 1 in the sample, or 0.5 without any sample."""
        usual = self.labels.mean() if len(self.labels) else 0.5
        if not len(self.labels):
            return np.full(len(shares), usual)
        near = self.place(shares) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        top = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, top, axis=1), 0).astype(float) ** SHARPNESS
        total = weight.sum(axis=1)
        votes = (weight * self.labels[top]).sum(axis=1) / np.where(total > 0, total, 1)
        return np.clip(np.where((total > 0) & shares.any(axis=1), votes, usual), 0, 1)


def fit(sample: DataFrame) -> Voters:
    """Voters from a bounded table of (text, label)."""
    table = sample.toPandas()
    texts = pa.array(table["text"].tolist(), pa.string())
    shares = np.vstack([*term_shares(texts), np.empty((0, TERMS), np.float32)])
    labels = table["label"].to_numpy(float)
    rarity = np.log((1 + len(shares)) / (1 + (shares > 0).sum(axis=0))) + 1
    weighted = (shares * rarity).astype(np.float64)
    values, directions = np.linalg.eigh(weighted.T @ weighted)
    projection = (rarity[:, None] * directions[:, np.argsort(-values)[:DIMENSIONS]]).astype(np.float32)
    voters = Voters(projection, np.empty((0, DIMENSIONS), np.float32), labels)
    voters.vectors = voters.place(shares)
    return voters


def with_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", text_col: str = "text",
                 sample: int = SAMPLE, out_col: str = "quality_score") -> DataFrame:
    """``docs`` with ``out_col`` (0 to 1, higher: label 1 likelier).

    ``docs`` needs ``doc_id`` to find its labels. At most ``sample`` labelled
    documents outside the held-out fifth are learnt from; all are scored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    voters = spark.sparkContext.broadcast(fit(labelled_sample(docs, labels, label, sample)))
    docs = docs.drop(out_col)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [voters.value.scores(s) for s in term_shares(batch.column(at))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.concatenate([np.empty(0), *scores]), pa.float64())],
                names=[*batch.schema.names, out_col])

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias(out_col)).schema)


def accepted(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the vote doesn't reject, with their own columns."""
    score = free_name(docs, "quality_score")
    return with_quality(docs, labels, out_col=score).where(F.col(score) >= ACCEPT).select(docs.columns)
