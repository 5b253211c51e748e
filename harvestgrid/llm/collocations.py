"""Phrases whose words belong together, by stripes of next-word counts.

A stripe belongs to a prefix of words and counts the words that follow it. Each
task builds the stripes of a block of text, from the empty prefix (its counter
holds the single words) up to the longest. Stripes are merged elementwise; their
elements are dealt by prefix and next word, so that a prefix with very many
different next words is spread over all tasks too. The merged stripes hold all
that scoring needs: the extensions of a prefix, its own count (an element of the
prefix one word shorter) and the largest count of any phrase around it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harvestgrid.llm.stages import run_folder, stage
from harvestgrid.session import ship_package

#: Ends a piece of text; no UTF-8 text holds this byte.
BREAK = b"\xff"
BREAKS = bytes.maketrans(b".,;:!?\n\v\f\r", BREAK * 10)
#: Words in a block, its last text aside.
BLOCK = 2_000_000
#: The stripes' elements of one block travel together, packed by part.
STRIPES = pa.schema([("prefix", pa.string()), ("next", pa.string()), ("n", pa.int64())])
ZSTD = pa.ipc.IpcWriteOptions(compression="zstd")


class WordCodes(dict):
    """Numbers words in the order in which they are first looked up, after the break."""

    def __init__(self):
        super().__init__({BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = code = len(self)
        return code


def block_stripes(codes: np.ndarray, n_words: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Stripes of one block, by length of the phrases: for each element the
    prefix (its place among the elements of the length before), the next word
    and the count. ``codes``: the words by place, 0 where a piece ends."""
    codes = np.append(codes, [0] * longest).astype(np.int64)
    place = np.flatnonzero(codes)
    element = np.zeros(len(place), np.int64)
    for length in range(longest):
        follows = codes[place + length]
        place, element, follows = (x[follows > 0] for x in (place, element, follows))
        keys, element, counts = np.unique(element * n_words + follows, return_inverse=True, return_counts=True)
        yield keys // n_words, keys % n_words, counts


def packed_stripes(codes: np.ndarray, words: list[bytes], longest: int, parts: int) -> Iterator[tuple[int, bytes]]:
    """The stripes of one block as (part, elements). An element's part follows
    from its words alone, so that equal elements of all blocks meet."""
    names = pa.array(words, pa.binary()).cast(pa.string(), safe=False)
    own = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    phrases, mixed, tables, part = pa.array([""]), np.zeros(1, np.uint64), [], []
    for prefix, follows, counts in block_stripes(codes, len(words), longest):
        table = pa.table([phrases.take(pa.array(prefix)), names.take(pa.array(follows)), pa.array(counts, pa.int64())], schema=STRIPES)
        phrases = pc.binary_join_element_wise(table["prefix"], table["next"], " ").combine_chunks()
        if not tables:
            phrases = table["next"].combine_chunks()
        mixed = (mixed[prefix] * np.uint64(1_000_003) + own[follows]) % np.uint64(2**32)
        tables.append(table)
        part.append(mixed % np.uint64(parts))
    part = np.concatenate(part)
    order = np.argsort(part, kind="stable")
    table = pa.concat_tables(tables).take(pa.array(order))
    bounds = np.flatnonzero(np.diff(part[order], prepend=-1.0, append=-1.0))
    for start, end in zip(bounds[:-1], bounds[1:]):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, STRIPES, options=ZSTD) as out:
            out.write_table(table.slice(start, end - start))
        yield int(part[order[start]]), sink.getvalue().to_pybytes()


def stripes(docs: DataFrame, longest: int, parts: int) -> DataFrame:
    """Packed stripes of (``lang``, ``text``) rows, one row for each block, language and part."""
    def flush(blocks: dict) -> Iterator[dict]:
        for lang, (numbers, codes) in blocks.items():
            for part, elements in packed_stripes(np.concatenate(codes), list(numbers), longest, parts):
                yield {"lang": lang, "part": part, "stripes": elements}
        blocks.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("lang", pa.string()), ("part", pa.int32()), ("stripes", pa.binary())])
        blocks, size = {}, 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                # Lower-casing bytes changes A-Z alone.
                text = (text.as_py() or b"").lower().translate(BREAKS).replace(BREAK, b" \xff ").split()
                numbers, codes = blocks.setdefault(lang, (WordCodes(), []))
                codes.append(np.fromiter(map(numbers.__getitem__, text), np.int64, len(text)))
                codes.append(np.zeros(1, np.int64))
                size += len(text)
                if size > BLOCK:
                    yield pa.RecordBatch.from_pylist(list(flush(blocks)), schema)
                    size = 0
        yield pa.RecordBatch.from_pylist(list(flush(blocks)), schema)

    return docs.select("lang", F.col("text").cast("binary")).mapInArrow(run, "lang string, part int, stripes binary")


def merge_stripes(packed: DataFrame, least: int) -> DataFrame:
    """Add the stripes up: (``lang``, ``phrase``, ``size`` in words, ``n``) of all
    phrases with a count of ``least`` or more, and one row without a phrase for
    each language and part, with the count of all its words."""
    def merge(key: tuple, group: pa.Table) -> pa.Table:
        elements = pa.concat_tables(pa.ipc.open_stream(data.as_buffer()).read_all() for data in group["stripes"])
        total = pc.sum(elements.filter(pc.equal(elements["prefix"], ""))["n"]).as_py() or 0
        merged = elements.group_by(["prefix", "next"], use_threads=False).aggregate([("n", "sum")])
        merged = merged.filter(pc.greater_equal(merged["n_sum"], least))
        phrase = pc.utf8_ltrim(pc.binary_join_element_wise(merged["prefix"], merged["next"], " "), " ")
        size = pc.add(pc.count_substring(phrase, " "), 1)
        return pa.table({"lang": pa.array([key[0].as_py()] * (len(merged) + 1), pa.string()),
                         "phrase": pa.array([None, *phrase.to_pylist()], pa.string()),
                         "size": pa.array([0, *size.to_pylist()], pa.int32()),
                         "n": pa.array([total, *merged["n_sum"].to_pylist()], pa.int64())})

    return packed.groupBy("lang", "part").applyInArrow(merge, "lang string, phrase string, size int, n long")


def inner_phrases(phrase: Column, size: Column) -> Column:
    """All shorter phrases of two words or more inside a phrase of ``size`` words."""
    words = F.split(phrase, " ")
    return F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda start: F.array_join(F.slice(words, start, k), " "))))


def score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)), exact for counts under 10^15."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), left * right)


def collocations(docs: DataFrame, top: int = 2000, least: int = 10, longest: int = 3, cover: int = 50) -> DataFrame:
    """The phrases of two to ``longest`` words that hold together best, for each language.

    Takes the columns ``lang`` (null: ``und``) and ``text`` (null: empty). A-Z
    are lower-cased, the text is cut into pieces at ``.,;:!?`` and line ends, and
    these into words at blanks. A phrase counts from ``least`` occurrences on.
    Its score, in millionths, is its count squared over the product of its two
    parts' counts, at the cut where that is lowest. A phrase is left out if a
    longer one around it has at least ``cover`` % of its count.

    Returns ``lang``, ``rank``, ``phrase``, its count ``a``, its parts' counts
    ``l`` and ``r``, ``n`` (words of the language) and ``score``. Ties are broken
    by count, then by phrase. An empty table gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counts = stage(merge_stripes(stripes(docs, longest, parts), least), f"{run_folder(spark, 'collocations')}/counts")
    totals = counts.where("phrase IS NULL").groupBy("lang").agg(F.sum("n").alias("n"))
    counts = counts.where("phrase IS NOT NULL")
    around = (counts.where("size > 2").select("lang", F.explode(inner_phrases(F.col("phrase"), F.col("size"))).alias("phrase"), "n")
              .groupBy("lang", "phrase").agg(F.max("n").alias("around")))
    kept = (counts.where("size > 1").withColumnRenamed("n", "a").join(around, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("around") < cover * F.col("a"), F.lit(True))))
    words = F.split("phrase", " ")
    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).withColumns({
        "left": F.array_join(F.slice(words, F.lit(1), F.col("cut")), " "),
        "right": F.array_join(F.slice(words, F.col("cut") + 1, F.col("size")), " ")})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    cuts = cuts.withColumn("score", score(F.col("a"), F.col("l"), F.col("r")))
    lowest = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("lowest"))
              .select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
