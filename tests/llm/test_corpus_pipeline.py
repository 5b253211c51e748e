"""All pipeline stages on odd rows: nulls, repeats, long texts, clashing column names."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from harvestgrid.llm import exact_dedup, packing
from harvestgrid.llm.byte_pairs import read_ranks

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, kept boolean, quality_score double, "
          "digest string, spans string, component_id long")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(12)
    sentence = lambda n: " ".join("".join(rng.choices("aeiklmnorst", k=rng.randrange(2, 8))) for _ in range(n))
    good = [sentence(80) for _ in range(60)]
    poor = ["!!! ".join(t.upper().split()) for t in good[:30]]
    near = good[0].rsplit(" ", 1)[0] + " other"
    texts = good + poor + [good[1], good[1].replace(" ", "\n"), near, f"{sentence(50)} write to a.b@example.org", None, "", sentence(30000), good[3]]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, good[3]), (None, good[4]), (None, None)]
    path = str(tmp_path_factory.mktemp("documents"))
    fill = [None] * 8
    spark.createDataFrame([(i, t, *fill) for i, t in rows], SCHEMA).write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(90)] + [(91, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_columns_and_take_effect(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, []
    for i, (_, apply) in enumerate(corpus_pipeline.STAGES):
        apply(spark, docs, folder).write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        if i < 4:
            assert docs.columns == columns
        kept.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    quality, exact, near, masked, packed = kept
    assert set(range(60)) <= quality and not quality & set(range(60, 90))
    assert set(range(60)) <= exact and not exact & {90, 91, 97}
    assert near == exact - {92}
    assert packed == masked == near
    ids = spark.read.parquet(f"{tmp_path}/1").where("doc_id = 3").count()
    assert ids == 1  # a repeated row stays once
    text = spark.read.parquet(f"{tmp_path}/3").where("doc_id = 93").first()
    assert text["text"].endswith("write to <EMAIL>") and text["n_chars"] == len(text["text"])
    tokens = {i: token for token, i in read_ranks(None).items()}
    for row in spark.read.parquet(f"{tmp_path}/3").where("doc_id is not null").collect():
        pieces = docs.where(docs.doc_id == row["doc_id"]).orderBy("piece").collect() if row["doc_id"] in (0, 93, 96) else []
        ids = [i for piece in pieces for i in piece["ids"]]
        assert not pieces or ids[-1] == packing.SEPARATOR_ID and b"".join(tokens[i] for i in ids[:-1]).decode() == row["text"]


def test_run_equals_its_stages_and_takes_an_empty_table(spark, folder, tmp_path):
    assert corpus_pipeline.run(spark, folder).agg(F.max("length")).first()[0] == 1024
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_texts_that_share_an_id_are_told_apart(spark):
    docs = spark.createDataFrame([(1, "A"), (2, "A"), (2, "B"), (2, "B"), (None, "C")], "doc_id long, text string")
    kept = exact_dedup.distinct_texts(docs, exact_dedup.new_index(spark, 2), 2)
    assert sorted(r["text"] for r in kept.collect()) == ["A", "B", "C"]


def test_very_long_white_space_is_encoded_as_the_tokenizer_does():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.byte_encoder(None)
    for text in (f"a{' ' * 2_000_000}b", f"a{chr(10) * 20_001}b {' ' * 20_000}", f"{' ' * 20_000}<|endoftext|> c"):
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids
