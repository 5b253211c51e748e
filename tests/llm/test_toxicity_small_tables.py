"""A few labelled texts are enough to learn from. The insults are made up for the test."""

from __future__ import annotations

import random

from harvestgrid.llm import toxicity

WORDS = "river mill field stone bridge water night church farmer cattle market harvest summer winter road".split()


def test_ten_toxic_texts_calibrate_the_score(spark):
    rng = random.Random(5)
    rows = []
    for i in range(100):
        words = rng.choices(WORDS, k=40)
        if i % 10 == 0:
            words[rng.randrange(40)] = "zorgface"
        rows.append((i, " ".join(words), int(i % 10 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = toxicity.with_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic")).collect()
    assert {r["doc_id"] for r in scored if r["toxicity_score"] >= 0.5} == set(range(0, 100, 10))
