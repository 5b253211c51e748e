"""Corpus operators on small built tables, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from harvestgrid.llm import (exact_dedup, fingerprint, html_text, near_dedup, neighbours, packing, pieces, pii,
                             quality, toxicity, warc)

WORDS = "river mill field stone bridge water night church farmer cattle market harvest summer winter road".split()


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + "".join(rng.choices("abcdeiklmnorst", k=2)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Unique texts, a chain of near copies, exact copies and odd rows."""
    rng = random.Random(4)
    rows = [sentence(rng, n) for n in (3, 5, 40, 200, 900)]
    base = sentence(rng, 120).split()
    for _ in range(12):  # each differs from the one before in one more word
        base[rng.randrange(120)] = "new" + str(rng.randrange(999))
        rows.append(" ".join(base))
    rows += [rows[2], rows[2].replace(" ", "\t\n", 3), rows[2].upper(), "", " \n", None, "é" * 5000, "one", "ONE "]
    return [(i * 3, t, "clash", i) for i, t in enumerate(rows)]


def table(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string, kept string, n_shingles int")


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string")


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_exact_copies_and_a_later_delivery(spark, texts):
    index = exact_dedup.new_index(spark, 3)
    got = {r["doc_id"]: r for r in exact_dedup.deduplicate(table(spark, texts), index, 3).collect()}
    groups = {}
    for i, t, *_ in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    assert len(got) == len(texts)
    for text, ids in groups.items():
        for i in ids:
            assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (min(ids), len(ids), i == min(ids))
            assert got[i]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    later = spark.createDataFrame([(1, texts[0][1]), (2, "new text")], "doc_id long, text string")
    assert {r["doc_id"]: r["keep_id"] for r in exact_dedup.deduplicate(later, index, 3).collect()} == {1: 0, 2: 2}
    assert exact_dedup.deduplicate(empty(spark), index, 3).count() == 0


@pytest.mark.parametrize("percent", [80, 95])
def test_near_duplicates_match_all_pairs(spark, texts, percent):
    sets = {i: shingles(t) for i, t, *_ in texts}
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    got = near_dedup.near_duplicates(table(spark, texts), percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(s), root(i)) for i, s in sets.items()}
    stay = near_dedup.distinct_documents(table(spark, texts), percent)
    assert stay.columns == ["doc_id", "text", "kept", "n_shingles"]
    assert {r["doc_id"] for r in stay.collect()} == {root(i) for i in sets}
    assert near_dedup.near_duplicates(empty(spark)).count() == 0


def test_closest_ties_find_pairs_unlike_the_centre():
    rng = np.random.default_rng(0)
    sets = []
    for _ in range(20):  # pairs of like sets that have nothing else in common
        a = rng.integers(0, 2**63, 100, dtype=np.uint64)
        sets += [a, np.concatenate((a[:97], rng.integers(0, 2**63, 3, dtype=np.uint64)))]
    members = [{"id": i, "n": len(s), "tied": False, "sketch": near_dedup.sketch(s)} for i, s in enumerate(sets)]
    assert sorted(near_dedup.closest_ties(members, 80)) == [(2 * i, 2 * i + 1) for i in range(20)]


def one_by_one(lengths, capacity):
    """Sequences that best fit opens when it takes the documents singly, longest first."""
    gaps = []
    for n in sorted(lengths, reverse=True):
        gap = min((g for g in gaps if g >= n), default=None)
        if gap is None:
            gap = capacity
        else:
            gaps.remove(gap)
        gaps.append(gap - n)
    return len(gaps)


def test_packing_is_whole_and_tight(spark, texts):
    from tokenizers import Tokenizer

    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = texts + [(1, "ends <|endoftext|> here", "", 0)]
    got = packing.pack(table(spark, rows), capacity=64).collect()
    by_doc, by_sequence = {}, {}
    for r in got:
        by_doc.setdefault(r["doc_id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, t, *_ in rows:
        ids = np.array(coder.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        found = sorted(by_doc[i], key=lambda r: r["piece"])
        assert [r["length"] for r in found][1:] == [64] * (len(found) - 1)
        at = 0
        for r in found:
            assert r["start"] == at and r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]])
            at += r["length"]
        assert at == len(ids)
    for places in by_sequence.values():
        ends = [0] + [o + n for o, n in sorted(places)]
        assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert len(by_sequence) == one_by_one([r["length"] for r in got], 64)
    assert packing.pack(empty(spark)).count() == 0


def test_best_fit_equals_one_by_one():
    rng = np.random.default_rng(1)
    for _ in range(30):
        lengths = rng.integers(1, 33, rng.integers(1, 200))
        values, counts = np.unique(lengths, return_counts=True)
        places = packing.best_fit(dict(zip(values.tolist(), counts.tolist())), 32)
        used = set()
        for length, number in zip(values, counts):
            runs = places[places[:, 0] == length]
            for rank in range(number):
                _, first_rank, first, take, _ = runs[runs[:, 1] <= rank][-1]
                used.add(first + (rank - first_rank) // take)
        assert len(used) == one_by_one(lengths, 32)


def test_piece_ids_equal_the_library(texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, coder = sentencepiece.SentencePieceProcessor(model_file=path), pieces.ChunkCoder(path)
    odd = ["", " ", "  ", "a  b ", "▁x▁▁", "\n \t", "x\x00y", "漢字 かな", "🙂 🙂", "<s> 12 </s>", "a" * 3000]
    for text in odd + [t or "" for _, t, *_ in texts]:
        want = model.encode(text, add_bos=True, add_eos=True)
        got = next(coder.encode([text]))
        assert got.tolist() == want and coder.decode(got) == model.decode(want)


def plain_spans(text):
    """The patterns in their plain form. All data in this test is made up."""
    number = lambda s: re.sub(r"\D", "", s)

    def luhn(s):
        d = [int(c) for c in reversed(number(s))]
        return 13 <= len(d) <= 19 and (sum(d[::2]) + sum(sum(divmod(2 * x, 10)) for x in d[1::2])) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(number(s)) <= 15)}
    return {k: [(m.start(), m.end()) for m in re.finditer(p, text) if ok(m[0])] for k, (p, ok) in rules.items()}


def test_personal_data_positions_and_redaction(spark):
    rng = random.Random(8)
    parts = ["a.b@c.de", "x@y.com_z@w.org", "@", ".", "é", " ", "🙂", "1.2.3.4", "256.1.1.1", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111",
             "4111-1111-1111-1112", "+1 (499) 555-6503", "+12", "00255.1.1.1", "a@b", "a@b..c", "%%", "-", "12345678901234567890", "\n"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(300)] + ["", "1" * 20000, "a.a" * 9000 + "@"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(-1, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for r in pii.find_personal_data(docs).collect():
        for kind, spans in plain_spans(r["text"] or "").items():
            assert [(s["start"], s["end"]) for s in r[f"pii_{kind}"]] == spans, (kind, r["text"])
    note = "Pay DE89370400440532013000 from account, api key = 'a1B2c3D4e5F6a7B8c9D0e1F2a3B4c5D6', ask a@b.de or +1 (499) 555-6503."
    clean = pii.redact(spark.createDataFrame([(1, note, "x"), (2, None, "y")], "doc_id long, text string, spans string"))
    assert clean.columns == ["doc_id", "text", "spans"]
    got = {r["doc_id"]: r["text"] for r in clean.collect()}
    assert got == {1: "Pay <IBAN> from account, api key = '<SECRET>', ask <EMAIL> or <PHONE>.", 2: None}


def test_fingerprints_estimate_similarity(spark):
    rng = random.Random(2)
    rows, want = [], []
    for i in range(60):
        a = sentence(rng, 150).split()
        b = a[:int(150 * i / 60)] + sentence(rng, 150 - int(150 * i / 60)).split()
        rows.append((i, " ".join(a), " ".join(b)))
        x, y = shingles(rows[-1][1]), shingles(rows[-1][2])
        want.append(len(x & y) / len(x | y))
    rows += [(98, "", None), (99, "Same  text", "same text")]
    df = spark.createDataFrame(rows, "id long, a string, b string")
    df = fingerprint.with_fingerprint(fingerprint.with_fingerprint(df, "a", "fa"), "b", "fb")
    got = {r["id"]: r["n"] for r in df.select("id", fingerprint.likeness(F.col("fa"), F.col("fb")).alias("n")).collect()}
    errors = np.array([got[i] - want[i] for i in range(60)])
    assert abs(errors).max() < 0.15 and abs(errors.mean()) < 0.02
    assert got[98] == got[99] == 1.0


def test_next_row_goes_round(spark):
    ids = random.Random(3).sample(range(10_000), 500)
    df = spark.createDataFrame([(i, str(i)) for i in ids], "id long, v string")
    order = sorted(ids, reverse=True)
    want = dict(zip(order, map(str, order[1:] + order[:1])))
    assert {r["id"]: r["next_v"] for r in neighbours.with_next(df, "id", ["v"], 7).collect()} == want


def test_archives_round_trip(spark):
    big = "<p>" + "ü" * 600 + "\r\n\r\nWARC/1.1\r\n"
    rows = [(1, "http://b.org/x", big), (2, "https://a.org:80/y#z", big), (3, None, None), (4, "http://a.org/y", "small"),
            (5, "http://b.org/x", "small"), (6, "//B.org/x", big)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = warc.archive_round_trip(pages, 3).collect()
    for r in got:
        payload = (dict((i, h) for i, _, h in rows)[r["page_id"]] or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 6) if r["page_id"] in (1, 2) else ("response", None))
    keys = [(r["url_key"], r["timestamp"], r["page_id"]) for r in got]
    assert keys == sorted(keys) and len(keys) == 6


def test_loser_tree_merges_any_runs():
    rng = random.Random(1)
    for k in range(9):
        runs = [sorted(rng.choices(range(30), k=rng.randrange(6))) for _ in range(k)]
        assert list(warc.merge_runs(runs, key=lambda x: (x,))) == sorted(x for r in runs for x in r)


def test_page_text(spark):
    long = "The fair drew more visitors this year than ever before, the mayor said on Sunday to a crowd of farmers."
    pages = [
        (1, f"<nav><a href=/>Home</a></nav><div class=ad>{long}</div><article><h1>A &amp; B</h1><p><b>One.<br><p>{long}</p><script>'</p>'</script></article><footer>{long}</footer>",
         f"A & B\n\nOne.\n\n{long}"),
        (2, f"<div class='cookie-notice'>{long}</div><main><p>Yes.</p></main><section id=comments><p>{long}</p></section>", "Yes."),
        (3, None, ""), (4, "", ""), (5, "<", "")]
    df = spark.createDataFrame([(i, h, "old") for i, h, _ in pages], "page_id long, html string, text string")
    assert {r["page_id"]: r["text"] for r in html_text.main_text(df).collect()} == {i: t for i, _, t in pages}


def test_classifiers_on_held_out_documents(spark):
    """Invented texts: poor ones are full of marks, and toxic ones hold made-up insults."""
    rng = random.Random(6)
    rows, labels = [], []
    for i in range(900):
        words = sentence(rng, 60).split()
        poor, toxic = i % 5 == 0, i % 3 == 0
        if toxic:
            for _ in range(4):
                words[rng.randrange(60)] = rng.choice(["zorgface", "blatherskull", "mudbrainer"])
        rows.append((i, ("!!! " if poor else " ").join(words)))
        labels.append((i, int(not poor), int(toxic)))
    docs = spark.createDataFrame(rows + [(5000, None), (5001, "")], "doc_id long, text string")
    known = spark.createDataFrame(labels + [(7000, None, None)], "doc_id long, quality int, toxic int")
    held = [i for i in range(900) if zlib.crc32(str(i).encode()) % 5 == 0]
    for scored, column, at in ((quality.with_quality(docs, known), "quality_score", 1),
                               (toxicity.with_toxicity(docs, known), "toxicity_score", 2)):
        got = {r["doc_id"]: r[column] for r in scored.collect()}
        assert len(got) == 902 and all(0 <= s <= 1 for s in got.values())
        assert np.mean([(got[i] >= 0.5) == labels[i][at] for i in held]) > 0.97
    assert quality.accepted(docs, known).columns == docs.columns
    assert quality.with_quality(docs, known.limit(0)).count() == 902
    assert toxicity.with_toxicity(docs, known.limit(0)).count() == 902
