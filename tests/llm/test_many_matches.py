"""Texts with very many matches. All addresses and keys are made up for the test."""

from __future__ import annotations

import re

from harvestgrid.llm import pii

KEY = "ab12cd34" * 5


def test_spans_and_masks_of_a_text_full_of_addresses(spark):
    parts = [f"naïve😀{i} user{i}@mail.example" if i % 3 else f"10.0.{i % 300}.7" for i in range(20_000)]
    text = " ".join(parts) + f" token: {KEY}, {KEY}"
    docs = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    row = pii.find_personal_data(docs).where("doc_id = 1").first()
    emails = [m.span() for m in re.finditer(r"user\d+@mail\.example", text)]
    addresses = [m.span() for m in re.finditer(r"(?<!\d)10\.0\.(\d+)\.7", text) if int(m[1]) < 256]
    assert [(s["start"], s["end"]) for s in row["pii_email"]] == emails
    assert [(s["start"], s["end"]) for s in row["pii_ip"]] == addresses
    assert [text[s["start"]:s["end"]] for s in row["pii_secret"]] == [KEY, KEY]
    want = re.sub(r"user\d+@mail\.example", "<EMAIL>", text).replace(KEY, "<SECRET>")
    want = re.sub(r"(?<!\d)10\.0\.(\d+)\.7", lambda m: "<IP>" if int(m[1]) < 256 else m[0], want)
    assert {r["doc_id"]: r["text"] for r in pii.redact(docs).collect()} == {1: want, 2: None, 3: ""}
