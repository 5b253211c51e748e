"""Toxicity by compression distance.

Two zstandard dictionaries are trained on labelled texts: one on ordinary text,
the other also on what is telling of toxic text. Each window of a document, a
word with a mark at its start, is compressed with both. A window that gets
shorter with the toxic dictionary speaks for toxicity, and thresholds
calibrated on the labelled texts turn a document's windows into a score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestgrid.llm.labels import labelled_sample
from harvestgrid.llm.stages import run_folder, stage
from harvestgrid.session import ship_package

#: Labelled documents to learn from at most.
SAMPLE = 6000
DICTIONARY_BYTES = 4096
#: Stretches of ordinary text that the ordinary dictionary is trained on at most.
WINDOWS = 20_000
WORD = re.compile(r"[^\W\d_]+")
#: A telling start of words is in so many times as large a share of the toxic texts as of the ordinary ones.
LIFT = 10
#: Marks where a word starts. Ordinary text lacks it, so only a telling start can match across it.
START = "\x01\x02"
#: An easily compressed tail, without which short windows are stored as they are.
TAIL = bytes(64)
GAINS = range(1, 9)
#: Windows whose lengths a task remembers; the table starts anew beyond it.
TABLE_SIZE = 400_000


def telling_starts(sample: DataFrame) -> list[str]:
    """Starts of words that mark the toxic texts of a table of (text, label),
    the most frequent last.

    A start counts if it is in more toxic texts than chance explains, at a
    level where less than one of all starts would pass by chance. If none
    does, as in a small table, the likeliest are taken. Copies of a text repeat
    its words in the same contexts and add nothing.
    """
    words = sample.select("label", F.xxhash64("text").alias("doc"), F.regexp_extract_all(
        F.lower(F.coalesce("text", F.lit(""))), F.lit(r"\p{L}+"), F.lit(0)).alias("w"))
    total = {row["label"]: row["n"] for row in words.groupBy("label").agg(F.count_distinct("doc").alias("n")).collect()}
    toxic_texts, ordinary_texts = total.get(1, 0), total.get(0, 0)
    pairs = words.select("label", "doc", F.explode(F.arrays_zip(
        F.concat(F.array(F.lit("")), F.slice("w", F.lit(1), F.greatest(F.size("w") - 1, F.lit(0)))).alias("before"),
        F.col("w").alias("word"))).alias("pair")).select("label", "doc", "pair.*").where(F.length("word") >= 3)
    pairs = pairs.groupBy("label", "before", "word").agg(F.min("doc").alias("doc")).select("label", "doc", "word").distinct()
    starts = pairs.select("label", "doc", F.explode(F.transform(
        F.sequence(F.lit(3), F.least(F.length("word"), F.lit(10))), lambda k: F.substr("word", F.lit(1), k))).alias("start")).distinct()
    counts = starts.groupBy("start").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("ordinary"))
    # Chernoff's bound on the chance of so many toxic texts, as a negative logarithm
    expected = toxic_texts * (F.col("ordinary") + 1) / (ordinary_texts + 1)
    evidence = F.col("toxic") * F.log(F.col("toxic") / expected) - F.col("toxic") + expected
    counts = stage(counts.where("toxic > 0").withColumn("evidence", F.when(F.col("toxic") > expected, evidence).otherwise(0.0))
                   .withColumn("lift", F.col("toxic") / expected), run_folder(sample.sparkSession, "toxicity-starts"))
    tests, most = counts.agg(F.count(F.lit(1)), F.max("evidence")).first()
    found = counts.where((F.col("evidence") > 0) & (F.col("evidence") >= min(np.log(max(tests, 1)), most or 0.0)))
    if tests and most >= np.log(tests):
        found = found.where(F.col("lift") >= LIFT)
    telling = {row["start"]: row["toxic"] for row in found.collect()}
    chosen = {}
    for start in telling:
        if any(start[:k] in telling for k in range(3, len(start))):
            continue
        # drawn out while nearly all of its words go on alike
        while longer := [s for s in telling if len(s) == len(start) + 1 and s.startswith(start)
                         and telling[s] >= 0.9 * telling[start]]:
            start = longer[0]
        chosen[start] = telling[start]
    return sorted(chosen, key=lambda s: (chosen[s], s))


def train_dictionaries(ordinary_texts: Iterator[str], starts: list[str]) -> tuple[bytes, bytes]:
    """(ordinary, toxic). The toxic one shares the ordinary one's statistics
    and ends in the telling starts, so that only these make a difference."""
    encoded = (text.lower().encode() for text in ordinary_texts)
    windows = [w for w in islice((t[i:i + 256] for t in encoded for i in range(0, len(t), 256)), WINDOWS) if len(w) >= 8]
    try:
        ordinary = zstandard.train_dictionary(DICTIONARY_BYTES, windows).as_bytes()
    except zstandard.ZstdError:  # too little text to train on
        ordinary = b" " + b" ".join(windows)[:DICTIONARY_BYTES].ljust(8)
    return ordinary, ordinary + "".join(f"{START}{s} " for s in starts).encode()


class Windows:
    """What the toxic dictionary saves on the windows of a text."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        # A search through all earlier matches: faster strategies overlook starts that begin alike.
        thorough = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_BTOPT, target_length=32, min_match=3, window_log=15, hash_log=13,
            chain_log=13, search_log=6, write_content_size=False, write_checksum=False, write_dict_id=False)
        self.coders = [zstandard.ZstdCompressor(compression_params=thorough, dict_data=zstandard.ZstdCompressionDict(d))
                       for d in (ordinary, toxic)]
        self.table: dict[str, int] = {}

    def gain(self, word: str) -> int:
        window = f"{START}{word} ".encode() + TAIL
        ordinary, toxic = (len(c.compress(window)) for c in self.coders)
        return ordinary - toxic

    def features(self, text: str) -> np.ndarray:
        words = WORD.findall(text.lower())
        if len(self.table) > TABLE_SIZE:
            self.table.clear()
        for word in set(words).difference(self.table):
            self.table[word] = self.gain(word)
        gains = np.fromiter(map(self.table.__getitem__, words), np.int64, len(words))
        if not len(gains):
            gains = np.zeros(1, np.int64)
        counts = np.array([(gains >= k).sum() for k in GAINS])
        return np.array([*counts / len(gains), gains.mean(), gains.max(), *np.log1p(counts), np.log(len(gains))])


class Calibration:
    """Logistic regression on the features, shifted so that the threshold
    with the best F1 on the labelled texts has the score 0.5."""

    def __init__(self, features: np.ndarray, labels: np.ndarray):
        self.mean, self.scale = features.mean(axis=0), features.std(axis=0) + 1e-9
        x = self._scaled(features)
        self.weights = np.zeros(x.shape[1])
        ridge = np.eye(x.shape[1])
        ridge[-1, -1] = 1e-3
        step = np.ones(1)
        while np.abs(step).max() > 1e-8:  # Newton steps on a strictly convex loss
            p = self._score(x)
            step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - labels) + ridge @ self.weights)
            self.weights -= step / max(1.0, np.abs(step).max())
        order = np.argsort(-(logits := x @ self.weights), kind="stable")
        hits = np.cumsum(labels[order])
        f1 = 2 * hits / (np.arange(1, len(order) + 1) + max(labels.sum(), 1))
        cut = int(np.argmax(f1))
        below = logits[order[min(cut + 1, len(order) - 1)]]
        self.weights[-1] -= (logits[order[cut]] + below) / 2

    def _scaled(self, features: np.ndarray) -> np.ndarray:
        return np.hstack(((features - self.mean) / self.scale, np.ones((len(features), 1))))

    def _score(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))

    def scores(self, features: np.ndarray) -> np.ndarray:
        return self._score(self._scaled(features))


def fit(sample: DataFrame) -> tuple[bytes, bytes, Calibration | None]:
    """Dictionaries and thresholds from a bounded table of (text, label)."""
    sample = stage(sample, run_folder(sample.sparkSession, "toxicity-sample"))
    starts = telling_starts(sample)
    table = sample.toPandas()
    texts, labels = table["text"].fillna(""), table["label"].to_numpy(float)
    ordinary, toxic = train_dictionaries(iter(texts[labels == 0]), starts)
    if not starts or len(set(labels)) < 2:
        return ordinary, toxic, None
    windows = Windows(ordinary, toxic)
    return ordinary, toxic, Calibration(np.array([windows.features(t) for t in texts]), labels)


def with_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", text_col: str = "text",
                  sample: int = SAMPLE) -> DataFrame:
    """``docs`` with ``toxicity_score`` (0 to 1, 0.5 or more: toxic).

    A null or empty text is scored as one ordinary window. Without labelled
    documents of both kinds, or anything telling in the toxic ones, every score is 0. ``docs`` needs ``doc_id`` to find
    its labels; at most ``sample`` of them, outside the held-out fifth, are
    learnt from.
    """
    ship_package(docs.sparkSession)
    ordinary, toxic, calibration = fit(labelled_sample(docs, labels, label, sample))
    docs = docs.drop("toxicity_score")
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = Windows(ordinary, toxic)
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            if calibration is not None and batch.num_rows:
                scores = calibration.scores(np.array([windows.features(t.as_py() or "") for t in batch.column(at)]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "toxicity_score"])

    return docs.mapInArrow(run, docs.select("*", F.lit(0.0).alias("toxicity_score")).schema)
