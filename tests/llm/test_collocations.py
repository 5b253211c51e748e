"""Collocations against counts of all phrases in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from harvestgrid.llm import collocations


def expected(rows, top, least, longest, cover):
    counts = defaultdict(Counter)
    for lang, text, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, n_of in counts.items():
        phrases = {p: n for p, n in n_of.items() if len(p) > 1 and n >= least}
        inside = {p[i:j] for p, n in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                  if j - i < len(p) and 100 * n >= cover * n_of[p[i:j]]}
        rows = []
        for p in phrases.keys() - inside:
            value, _, left, right = min((10**6 * n_of[p]**2 // (n_of[p[:k]] * n_of[p[k:]]), k, n_of[p[:k]], n_of[p[k:]])
                                        for k in range(1, len(p)))
            rows.append((-value, -n_of[p], " ".join(p).encode(), left, right))
        total = sum(n for p, n in n_of.items() if len(p) == 1)
        result += [(lang, i, p.decode(), -a, left, right, total, -value)
                   for i, (value, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(result)


@pytest.mark.parametrize(("top", "least", "longest", "cover"), [(2000, 10, 3, 50), (7, 3, 4, 80)])
def test_phrases_equal_a_count_of_all(spark, top, least, longest, cover):
    rng = random.Random(8)
    words = ["New", "york", "CITY", "Été", "été", "=", "\x1c", "a\xa0b", " ", "ß"] + [f"w{i}" for i in range(30)]
    rows = [(rng.choice(["en", "en", "en", "fr", None]), "".join(
        (rng.choice(["New york City", "x y z q"]) if rng.random() < .1 else rng.choice(words)) + rng.choice([" ", " ", " \t", ", ", "\n"])
        for _ in range(rng.randrange(80))), 1) for _ in range(300)]
    rows += [("en", None, 0), ("en", "", 0), ("de", " ,.", 0), ("en", "ha " * 5000, 0), *[rows[3]] * 12]
    docs = spark.createDataFrame(rows, "lang string, text string, n int").repartition(5)
    got = collocations.collocations(docs, top, least, longest, cover).collect()
    assert sorted(map(tuple, got)) == expected(rows, top, least, longest, cover)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 999_999_999_999_989, 999_999_999_999_999, 999_999_999_999_990
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert row.select(collocations.score(row.a, row.l, row.r)).head()[0] == 10**6 * a * a // (left * right)
