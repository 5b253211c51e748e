"""Access keys are masked whole. All keys in this file are made up for the test."""

from __future__ import annotations

from harvestgrid.llm import pii

HEADER, PAYLOAD, SIGNATURE = "eyJhbGci0iJIUzI1NiIsInR5cCI6IkpXVCJ9", "eyJzdWIiOiIxMjM0NTY3ODkwIiwibmFtZSI6Im5vb25lIn0", "a1B2c3D4e5F6a7B8c9D0e1F2a3B4c5D6e7F8a9B0c1D"


def test_all_parts_of_a_key_are_masked(spark):
    cases = [
        (f"token: {HEADER}.{PAYLOAD}.{SIGNATURE}, then", "token: <SECRET>.<SECRET>.<SECRET>, then"),
        (f"token: {HEADER}.e30.{SIGNATURE}", "token: <SECRET>.e30.<SECRET>"),
        (f"keys:\n- {PAYLOAD}\n- {SIGNATURE}", "keys:\n- <SECRET>\n- <SECRET>"),
        ("secret=" + SIGNATURE * 40 + ";", "secret=<SECRET>;"),
        (f"token {SIGNATURE} of the file {PAYLOAD}", f"token <SECRET> of the file {PAYLOAD}"),
        (f"file {HEADER}.{PAYLOAD}", f"file {HEADER}.{PAYLOAD}")]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in pii.redact(docs).collect()}
    assert got == {i: clean for i, (_, clean) in enumerate(cases)}
