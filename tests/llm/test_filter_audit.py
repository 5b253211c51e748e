"""The filter audit against filters applied one after the other."""

from __future__ import annotations

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from harvestgrid.llm import filter_audit

SCHEMA = "doc_id long, text string, lang string, good int, a string"


def failures(rows):
    """Set of failed filters of each row, in plain Python."""
    firsts = {}
    for i, t, *_ in rows:
        firsts[t or ""] = min(firsts.get(t or "", float("inf")), float("inf") if i is None else i)
    for i, t, *_ in rows:
        text, words = t or "", re.findall(r"[^\x20\x09-\x0D]+", t or "")
        yield {k for k, bad in {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": re.search("[#$%&*|]", text),
            "E": firsts[text] < (float("inf") if i is None else i)}.items() if bad}


def made_up_rows():
    rng = random.Random(3)
    rows = [(1, None, None, 1, ""), (2, "", "", None, ""), (None, "", "x", 1, ""), (None, "alone", "x", 0, ""),
            (5, " \n\t", "x", 1, ""), (9, "A" * 20000, "x", 1, "")]
    for i in range(10, 150):
        words = [rng.choice("ab") + str(rng.randrange(40 if i % 3 else 900)) for _ in range(rng.choice([20, 99, 100, 130]))]
        text = " ".join(words) + rng.choice(["", "", " #", " |", "\x1f"])
        rows.append((i, text.upper() if i % 7 == 0 else text, rng.choice("xy"), rng.choice([0, 1, None]), ""))
    return rows + [(i + 1000, *r[1:]) for i, r in enumerate(rows[40:60])] + [rows[50]] * 2


def test_every_order_equals_filters_applied_in_turn(spark):
    rows = made_up_rows()
    docs = filter_audit.with_failures(spark.createDataFrame(rows, SCHEMA))
    got = filter_audit.audit(docs, "ABCDE", F.coalesce("lang", F.lit("")), {"good_lost": F.col("good") == 1}).collect()
    want, removed_by = {}, {}
    for part in {r[2] or "" for r in rows}:
        here = [(f, r[3] == 1) for r, f in zip(rows, failures(rows)) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = here
            for step, letter in enumerate(order, 1):
                out = [x for x in left if letter in x[0]]
                left = [x for x in left if letter not in x[0]]
                failing = sum(letter in f for f, _ in here)
                want[part, order, step] = [len(left), len(out), failing - len(out), sum(f == {letter} for f, _ in here),
                                           sum(good for _, good in out)]
                removed_by[part, letter] = removed_by.get((part, letter), 0) + len(out)
    assert {(r[0], r[1], r[2]): list(r)[3:] for r in got} == {
        k: v + [removed_by[k[0], k[1][k[2] - 1]]] for k, v in want.items()}
    assert len(got) == len(want)


def test_no_documents_and_other_filters(spark):
    none = filter_audit.with_failures(spark.createDataFrame([], SCHEMA))
    assert filter_audit.audit(none, "ABCDE", F.col("lang"), {}).count() == 0
    docs = spark.createDataFrame([(True, False), (True, True), (False, False)], "P boolean, Q boolean")
    got = {(r.filter_order, r.step): (r.kept, r.removed, r.redundant, r.unique_fails, r.shapley)
           for r in filter_audit.audit(docs, "PQ", F.lit("all"), {}).collect()}
    assert got == {("PQ", 1): (1, 2, 0, 1, 3), ("PQ", 2): (1, 0, 1, 0, 1), ("QP", 1): (2, 1, 0, 0, 1), ("QP", 2): (1, 1, 1, 1, 3)}
