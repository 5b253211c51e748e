"""Exact deduplication against a persistent digest index.

The index is a Parquet table with one row per distinct text, bucketed and
sorted by the SHA-256 digest. A new delivery is reduced to one row per digest,
matched with the index by a sort-merge anti-join that reads the index in its
stored order, and what is new is appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestgrid.llm.stages import free_name, run_folder, stage

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def open_index(spark: SparkSession, name: str, path: str, buckets: int) -> str:
    """Create the index table ``name`` over the files in ``path``, or attach
    to the index already stored there. ``buckets`` must equal the number it
    was made with; about one per 100 MB of index keeps merges in memory."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id BIGINT) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{path}'")
    return name


def new_index(spark: SparkSession, buckets: int) -> str:
    """The name of an empty index in the session's shared folder."""
    path = run_folder(spark, "digest-index")
    return open_index(spark, path.rsplit("/", 1)[1].replace("-", "_"), path, buckets)


def normalized(text: str) -> F.Column:
    """Column ``text`` with each run of white space as one space; null as empty."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), WHITE_SPACE, " ")


def deduplicate(docs: DataFrame, index: str, buckets: int,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Match ``docs`` with the index, append its new texts, and report each row.

    Returns one row per input row: the id, ``keep_id`` (the row whose copy of
    the text stays: the one the index already has, else the smallest id of
    this delivery), ``group_size`` (rows of this delivery with the text),
    ``kept`` and ``text_sha256``. A null text equals an empty one. A repeated
    row (same id, same text) is reported once for each appearance, each
    ``kept`` where the id is the one that stays. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "exact-dedup")
    digests = stage(docs.select(F.col(id_col).alias("doc_id"),
                                F.sha2(normalized(text_col), 256).alias("text_sha256")),
                    f"{folder}/digests")
    delivered = digests.groupBy("text_sha256").agg(
        F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("group_size"))
    delivered = stage(delivered.withColumn("digest", F.unhex("text_sha256")), f"{folder}/delivered")

    known = spark.table(index)
    fresh = delivered.join(known.hint("merge"), "digest", "left_anti")
    (fresh.select("digest", F.col("first_id").alias("keep_id"))
     .repartition(buckets, "digest").write.insertInto(index))

    # Both sides are dealt anew by the text form of the digest, so that
    # adaptive execution can split a text that has a large share of all rows.
    kept = known.select(F.lower(F.hex("digest")).alias("text_sha256"), "keep_id")
    groups = stage(delivered.select("text_sha256", "group_size").join(kept, "text_sha256"),
                   f"{folder}/groups")
    return digests.join(groups, "text_sha256").select(
        F.col("doc_id").alias(id_col), "keep_id", "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def distinct_texts(docs: DataFrame, index: str, buckets: int,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is new to the index, one for each text,
    with their own columns. Rows without an id stay, one for each text."""
    digest = free_name(docs, "digest")
    gone = (deduplicate(docs, index, buckets, id_col, text_col).where("not kept")
            .select(id_col, F.col("text_sha256").alias(digest)).distinct())
    return (docs.withColumn(digest, F.sha2(normalized(text_col), 256)).join(gone.hint("merge"), [id_col, digest], "left_anti")
            .dropDuplicates([id_col, digest]).select(docs.columns))
