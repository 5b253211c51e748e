"""Best-fit packing of tokenized documents into fixed-length sequences.

The work proceeds in supersteps. Documents and the gaps of open sequences are
sorted by length, all documents of one length look up their successor among
the gaps (the tightest that holds them), rank decides which document gets
which gap, the gaps shrink, and the next shorter length follows.

Lengths are whole numbers up to the capacity. So the sorted documents and gaps
are kept as runs of equal length, at most one for each length, however many
rows there are: Spark counts the runs, the sweep over them yields a table of
places, and every document finds its place in it by its rank, in parallel.
"""

from __future__ import annotations

import bisect
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from harvestgrid.llm.byte_pairs import SPACE, SPLIT, read_ranks
from harvestgrid.llm.stages import run_folder, stage
from harvestgrid.session import ship_package

TEXT_END = "<|endoftext|>"
LONG_BLANK = re.compile(f"[{SPACE}]{{10000,}}")
SEPARATOR_ID = 2
#: Documents whose pieces are held as Python rows at once.
BLOCK = 512
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, place long"
IDS = ", ids array<int>"


def byte_encoder(ranks_path: str | None) -> Callable[[str], list[int]]:
    """An encoder for a byte-level vocabulary of ranks, one base64 token a line.

    White space before a word, but for its last character, is one match of the
    split pattern. The pattern's search fails on very long runs, so these are
    encoded by themselves.
    """
    import tiktoken

    ranks = read_ranks(ranks_path)
    coder = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={TEXT_END: len(ranks)})
    whole = tiktoken.Encoding("whole", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(text: str) -> list[int]:
        ids, start = [], 0
        for run in LONG_BLANK.finditer(text):
            word_follows = run.end() < len(text) and not text.startswith(TEXT_END, run.end())
            ids += coder.encode(text[start:run.start()], allowed_special="all")
            start = run.end() - word_follows
            ids += whole.encode_ordinary(text[run.start():start])
        return ids + coder.encode(text[start:], allowed_special="all")

    return encode


def tokenized_pieces(docs: DataFrame, ranks_path: str | None, capacity: int, id_col: str, text_col: str,
                     with_ids: bool) -> DataFrame:
    """One row per piece; ``task`` and ``place`` number the pieces of a length
    within the task that made them."""
    kept = [("ids", pa.list_(pa.int32()))] if with_ids else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(ranks_path)
        task = TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in (b.slice(at, BLOCK) for b in batches for at in range(0, b.num_rows, BLOCK)):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "")
                ids.append(SEPARATOR_ID)
                data = np.array(ids, "<u4")
                start, end = 0, len(data) % capacity or capacity
                for piece in range(-(-len(data) // capacity)):
                    length = end - start
                    rows.append((doc_id, piece, start, length, zlib.crc32(data[start:end]), task, int(seen[length]),
                                 data[start:end].astype(np.int32) if with_ids else None))
                    seen[length] += 1
                    start, end = end, end + capacity
            yield pa.RecordBatch.from_pylist(
                [dict(zip(("doc_id", "piece", "start", "length", "ids_crc32", "task", "place", "ids"), r)) for r in rows],
                schema=pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()),
                                  ("length", pa.int64()), ("ids_crc32", pa.int64()), ("task", pa.int32()), ("place", pa.int64()), *kept]))

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, PIECE + IDS * with_ids)


def best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Places for ``counts[length]`` documents of each length, as rows of
    (length, first rank, first sequence, documents a sequence takes, offset).

    Document ``r`` of a run with first rank ``f`` goes to sequence
    ``first + (r - f) // take`` at ``offset + (r - f) % take * length``.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # gap: (first sequence, sequences)
    sizes: list[int] = []  # the gaps that exist, ascending
    places, opened = [], 0

    def put(gap: int, first: int, number: int) -> None:
        if gap and number:
            if gap not in gaps:
                gaps[gap] = []
                bisect.insort(sizes, gap)
            gaps[gap].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect.bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, number = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:  # nothing holds it: open as many sequences as the rest needs
                gap, first = capacity, opened
                number = -(-left // (capacity // length))
                opened += number
            take = gap // length
            full = min(number, left // take)
            places.append((length, rank, first, take, capacity - gap))
            rest = left - full * take if full < number else 0
            put(gap - take * length, first, full)
            if full < number:
                put(gap - rest * length, first + full, 1)
                put(gap, first + full + 1, number - full - 1)
            rank += full * take + rest
            left -= full * take + rest
    return np.array(places, np.int64).reshape(-1, 5)


def pack(docs: DataFrame, capacity: int = 1024, ranks_path: str | None = None,
         id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    A document is its token ids and a separator; a null text is an empty one.
    Only longer documents are cut, and the first piece takes the remainder.
    Returns for each piece: the id, ``piece``, ``start`` (its document's ids
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its
    place there, without gaps). ``with_ids`` adds ``ids``, the token ids of the
    piece. A repeated row is packed each time it appears.
    An empty table gives no rows. ``ranks_path``: the vocabulary file, by
    default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR.
    """
    ship_package(docs.sparkSession)
    folder = run_folder(docs.sparkSession, "packing")
    pieces = stage(tokenized_pieces(docs, ranks_path, capacity, id_col, text_col, with_ids), f"{folder}/pieces")
    by_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
    before = stage(by_task.withColumn("before", F.sum("n").over(
        Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))), f"{folder}/runs")
    counts = {r["length"]: r["n"] for r in before.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    places = best_fit(counts, capacity)
    keys = (places[:, 0] << 48) | places[:, 1]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = places[np.searchsorted(keys, (length << 48) | rank, "right") - 1]
            nth = rank - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(row[:, 2] + nth // row[:, 3]), pa.array(row[:, 4] + nth % row[:, 3] * length),
                 *batch.columns[6:]],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *["ids"] * with_ids])

    order = np.argsort(keys, kind="stable")
    places, keys = places[order], keys[order]
    ranked = pieces.join(before.select("length", "task", "before"), ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("place") + F.coalesce("before", F.lit(0))).alias("rank"),
        *["ids"] * with_ids)
    return ranked.mapInArrow(place, f"{id_col} long, piece int, start long, length long, ids_crc32 long, "
                                    "sequence_id long, offset long" + IDS * with_ids)
