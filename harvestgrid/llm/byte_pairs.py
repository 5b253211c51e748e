"""Byte-level BPE ids of texts, by one table of the corpus's distinct words.

Tokens never cross the start of a marked word (a word with the space before
it). Texts are taken in blocks. Each block numbers its distinct words, and its
texts become lists of these numbers, in order of position. The distinct words
of all blocks are shuffled by word, so that equal ones meet in one task and are
encoded once. Their ids return to the blocks, where every text's ids are its
words' ids, joined by position. So a word costs one row entry for each block,
however often it occurs, and the texts themselves are never shuffled.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestgrid.llm.stages import run_folder
from harvestgrid.session import ship_package

#: How the vocabulary splits text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: White space as that pattern sees it. Python's own \s has four characters more.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
BLANK = re.compile(f"[{SPACE}]")
MARKED_WORD = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
#: A slice of a long text that ends where a word ends, so that no marked word is cut.
SLICE = re.compile(f"(?s).{{1,1000000}}[{SPACE}]*[^{SPACE}]*")
#: Characters of text in a block, its last text aside.
BLOCK = 16_000_000
ROWS = pa.schema([("block", pa.int64()), ("doc_id", pa.int64()), ("part", pa.int32()),
                  ("numbers", pa.binary()), ("words", pa.binary())])
#: Between the words of a packed list; no UTF-8 text holds this byte.
GAP = b"\xff"


def packed(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers: first the low bytes of all, then the higher ones, mostly zeros."""
    return zstandard.compress(numbers.astype("<u4").view("u1").reshape(-1, 4).T.tobytes())


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), "u1").reshape(4, -1).T.copy().view("<u4").ravel()


def read_ranks(path: str | None) -> dict[bytes, int]:
    """Token bytes and ids of a rank file, one base64 token and its id a line."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class WordNumbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class WordCoder:
    """Encodes marked words with the ranks at ``path``."""

    def __init__(self, path: str | None):
        import tiktoken

        ranks = read_ranks(path)
        self.split = tiktoken.Encoding("split", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        # White space alone is one match of the pattern, whose search for its end fails on very long runs.
        self.whole = tiktoken.Encoding("whole", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, word: str) -> list[int]:
        return (self.whole if BLANK.match(word[-1]) else self.split).encode_ordinary(word)


def blocks(docs: DataFrame, parts: int) -> DataFrame:
    """A row for each text (``doc_id`` and the numbers of its words) and up to
    ``parts`` rows for each block (distinct words, and the steps between their numbers)."""
    def word_rows(block: int, numbers: WordNumbers) -> Iterator[dict]:
        words = np.array([w.encode() for w in numbers], object)
        part = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % parts
        order = np.argsort(part, kind="stable")
        for chosen in np.split(order, np.flatnonzero(np.diff(part[order])) + 1):
            if len(chosen):
                yield {"block": block, "part": part[chosen[0]], "numbers": packed(np.diff(chosen, prepend=0)),
                       "words": zstandard.compress(GAP.join(words[chosen]))}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, numbers = TaskContext.get().partitionId() << 32, 0, WordNumbers()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py() or ""
                found = [np.fromiter(map(numbers.__getitem__, MARKED_WORD.findall(piece[0])), np.uint32)
                         for piece in SLICE.finditer(text)]
                rows.append({"block": block, "doc_id": doc_id, "numbers": packed(np.concatenate(found or [np.empty(0)]))})
                size += len(text)
                if size > BLOCK:
                    rows.extend(word_rows(block, numbers))
                    block, size, numbers = block + 1, 0, WordNumbers()
            yield pa.RecordBatch.from_pylist(rows, ROWS)
        yield pa.RecordBatch.from_pylist(list(word_rows(block, numbers)), ROWS)

    return docs.mapInArrow(run, "block long, doc_id long, part int, numbers binary, words binary")


def encode_words(words: DataFrame, ranks_path: str | None) -> DataFrame:
    """Ids of the distinct words: for each block and part, ``sizes`` (ids of each
    word) and ``ids``. Rows of one part must lie in one partition."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, table = WordCoder(ranks_path), {}
        for batch in batches:
            sizes, ids = [], []
            for row in batch.column(2).to_pylist():
                words = zstandard.decompress(row).split(GAP)
                for word in words:
                    if word not in table:
                        table[word] = np.array(coder.encode(word.decode()), "<u4").tobytes()
                found = [table[word] for word in words]
                sizes.append(packed(np.fromiter(map(len, found), np.int64, len(found)) // 4))
                ids.append(packed(np.frombuffer(b"".join(found), "<u4")))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.binary()), pa.array(ids, pa.binary())],
                                             names=["block", "part", "sizes", "ids"])

    return words.select("block", "part", "words").mapInArrow(run, "block long, part int, sizes binary, ids binary")


def join_ids(texts: pa.Table, words: pa.Table) -> pa.Table:
    """Ids of one block's texts, from the numbers and the ids of its words."""
    def column(table: pa.Table, name: str) -> list[np.ndarray]:
        return [np.empty(0, "<u4"), *map(unpacked, table.sort_by("part")[name].to_pylist())]

    listed = pc.is_valid(texts["part"])
    numbers = np.concatenate([np.cumsum(steps) for steps in column(texts.filter(listed), "numbers")]).astype(np.int64)
    found, ids = np.concatenate(column(words, "sizes")).astype(np.int64), np.concatenate(column(words, "ids"))
    texts = texts.filter(pc.invert(listed))
    size, start = np.zeros((2, len(numbers)), np.int64)
    size[numbers], start[numbers] = found, np.cumsum(found) - found
    counts, joined = [], []
    for row in texts["numbers"]:
        row = unpacked(row.as_py())
        ends = np.cumsum(size[row])
        counts.append(int(ends[-1]) if len(ends) else 0)
        joined.append(ids[np.repeat(start[row] - ends + size[row], size[row]) + np.arange(counts[-1])].tobytes())
    return pa.table({"doc_id": texts["doc_id"], "n_tokens": pa.array(counts, pa.int64()), "ids": pa.array(joined, pa.binary())})


def encode(docs: DataFrame, ranks_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, without special tokens.

    Returns for each row the id, ``n_tokens`` and ``ids`` (little-endian
    unsigned 32-bit numbers). A null text is an empty one and has no ids. A
    repeated row is encoded each time it appears, a null id stays null, and an
    empty table gives no rows. ``ranks_path``: the vocabulary file, by default
    ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = run_folder(spark, "word-numbers")
    name = path.rsplit("/", 1)[1].replace("-", "_")
    # Stored by block, the texts needn't be shuffled to meet their words' ids.
    (blocks(docs.select(F.col(id_col).cast("long"), F.col(text_col)), parts)
     .write.bucketBy(parts, "block").option("path", path).saveAsTable(name))
    stored = spark.table(name)
    ids = encode_words(stored.where("part IS NOT NULL").repartition(parts, "part"), ranks_path)
    return (stored.select("block", "doc_id", "part", "numbers").groupBy("block").cogroup(ids.groupBy("block"))
            .applyInArrow(join_ids, "doc_id long, n_tokens long, ids binary").withColumnRenamed("doc_id", id_col))


def decode(encoded: DataFrame, ranks_path: str | None = None, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids in ``ids_col`` stand for. The
    token table is as small as the vocabulary, so every task joins the ids with
    its own copy. Null ids give null; an id outside the table is an error."""
    ship_package(encoded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {rank: token for token, rank in read_ranks(ranks_path).items()}
        for batch in batches:
            texts = [None if ids is None else b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()))
                     for ids in batch.column(ids_col).to_pylist()]
            yield batch.append_column("decoded", pa.array(texts, pa.binary()))

    schema = encoded.select("*", F.lit(None).cast("binary").alias("decoded")).schema
    return encoded.mapInArrow(run, schema)
