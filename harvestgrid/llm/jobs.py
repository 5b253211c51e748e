"""Corpus jobs: each reads the Parquet tables of a folder and returns one table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestgrid.llm import (byte_pairs, collocations, exact_dedup, filter_audit, fingerprint, html_text, near_dedup,
                             neighbours, packing, pieces, pii, quality, toxicity, warc)
from harvestgrid.llm.labels import held_out


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the document whose copy of its text stays."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    buckets = shuffle_partitions(spark)
    return exact_dedup.deduplicate(docs, exact_dedup.new_index(spark, buckets), buckets)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = pii.find_personal_data(docs)
    base = ["pii_email", "pii_ip", "pii_card", "pii_phone"]
    return found.select(
        "doc_id", *[F.size(c).cast("long").alias(c.replace("pii_", "n_")) for c in base],
        F.sha2(pii.spans_text(*base), 256).alias("base_sha256"),
        pii.spans_text(*[f"pii_{k.name}" for k in pii.KINDS]).alias("spans"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, whose second
    half is replaced by the start of the next document, with their likeness."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = fingerprint.with_fingerprint(docs, "text", "fingerprint")
    docs = neighbours.with_next(docs, "doc_id", ["text", "fingerprint"], shuffle_partitions(spark))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    docs = docs.withColumn("n_chars", F.char_length("text").cast("long")).withColumn("edited", F.concat(
        F.substr("text", F.lit(1), F.col("n_chars").cast("int") - half),
        F.substr("next_text", F.lit(1), half))).drop("text", "next_text")
    docs = fingerprint.with_fingerprint(docs, "edited", "edited_fingerprint")
    return docs.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint",
        fingerprint.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        fingerprint.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, its group of near copies (similarity of 0.85 or more)."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return near_dedup.near_duplicates(docs, percent=85)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return packing.pack(docs, capacity=1024)


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return pieces.round_trip(docs)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = quality.with_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _decided(scored, "quality_score", quality.ACCEPT)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out fifth."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _decided(scored, "toxicity_score", 0.5)


def _decided(scored: DataFrame, score: str, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col(score).alias("score"),
                         (F.col(score) >= threshold).cast("int").alias("predicted"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return html_text.main_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as its WARC archive holds it, in order of URL and time."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return warc.archive_round_trip(pages, shuffle_partitions(spark)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "timestamp")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each language, in every order, and the
    good and toxic documents that each step loses."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    labels = spark.read.parquet(f"{folder}/labels.parquet").groupBy("doc_id").agg(
        F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    return filter_audit.audit(
        filter_audit.with_failures(docs).join(labels, "doc_id", "left"), "ABCDE", F.coalesce("lang", F.lit("")),
        {"good_lost": F.col("quality") == 1, "toxic_lost": F.col("toxic") == 1})


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return byte_pairs.decode(byte_pairs.encode(docs)).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words that hold together best, for each language."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("lang", "text")
    return collocations.collocations(docs)
