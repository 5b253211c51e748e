"""SentencePiece ids of texts, by a table of distinct chunks.

No piece of the vocabulary continues past the start of a white-space run. So a
text falls apart into chunks, each a run of space markers with the word after
it, that are segmented independently. Each task keeps a table of the chunks it
has met: a distinct chunk is segmented once, and a text's ids are its chunks'
ids joined by position.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestgrid.session import ship_package

MARKER = "▁"
CHUNK = re.compile(" +[^ ]*")
#: Chunks that a task remembers; the table starts anew beyond it.
TABLE_SIZE = 400_000


class ChunkCoder:
    """Encodes and decodes whole texts with the model at ``model_path``."""

    def __init__(self, model_path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_path)
        across = [p for p in map(self.model.id_to_piece, range(self.model.get_piece_size()))
                  if re.search(f"[^{MARKER}]{MARKER}", p)]
        if across:
            raise ValueError(f"pieces cross white space, so chunks aren't independent: {across[:3]}")
        self.table: dict[str, bytes] = {}
        self.begin, self.end = ([i] if i >= 0 else [] for i in (self.model.bos_id(), self.model.eos_id()))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text with begin and end ids."""
        for text in texts:
            # The model puts a marker before a text and takes spaces for markers.
            chunks = CHUNK.findall(" " + text.replace(MARKER, " ")) if text else []
            table = self.table
            if new := [c for c in dict.fromkeys(chunks) if c not in table]:
                if len(table) > TABLE_SIZE:
                    table.clear()
                    new = list(dict.fromkeys(chunks))
                # Encoding adds the first space again; a lone space would be an empty text.
                for chunk, ids in zip(new, self.model.encode([c[1:] for c in new], num_threads=1)):
                    table[chunk] = np.array(ids or [self.model.piece_to_id(MARKER)], "<u4").tobytes()
            ids = b"".join(map(table.__getitem__, chunks))
            yield np.concatenate((self.begin, np.frombuffer(ids, "<u4"), self.end)).astype("<u4")

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())


def round_trip(docs: DataFrame, model_path: str | None = None,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, decode it again, and return for each row the
    id, ``n_tokens``, ``ids_sha256`` (ids as little-endian unsigned 32-bit) and
    ``decoded_sha256``. A null text is an empty one and has only the begin and
    end ids. ``model_path``: by default ``piece_bpe_32k.model`` in TOKENIZER_DIR.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ChunkCoder(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
        for batch in batches:
            counts, ids_hash, text_hash = [], [], []
            for ids in coder.encode(text.as_py() or "" for text in batch.column(1)):
                counts.append(len(ids))
                ids_hash.append(hashlib.sha256(ids.tobytes()).hexdigest())
                text_hash.append(hashlib.sha256(coder.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_hash, pa.string()), pa.array(text_hash, pa.string())],
                names=[id_col, "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col)).mapInArrow(
        run, f"{id_col} long, n_tokens long, ids_sha256 string, decoded_sha256 string")
