"""Scoring many short texts takes no more memory than scoring long ones."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from harvestgrid.llm import quality


def test_short_texts_are_scored_in_small_blocks():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(quality.SAMPLE, quality.DIMENSIONS)).astype(np.float32)
    projection = rng.normal(size=(quality.TERMS, quality.DIMENSIONS)).astype(np.float32)
    voters = quality.Voters(projection, vectors, rng.integers(0, 2, quality.SAMPLE).astype(float))
    texts = pa.array([f"made up text {i}" for i in range(2_000)])
    tracemalloc.start()
    try:
        scores = [voters.scores(shares) for shares in quality.term_shares(texts)]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert sum(map(len, scores)) == len(texts)
    assert peak < 30e6
