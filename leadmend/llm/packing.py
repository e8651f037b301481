"""Packing documents into training sequences by the sum-of-squares rule.

Each piece goes where the squared counts of open sequences per remaining space
become smallest, which keeps many different spaces open and wastes few tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmend.llm.byte_tokens import load_encoder

SEQUENCE_TOKENS, END_ID = 2048, 0
#: Expected pieces per packing task.  Each task leaves at most a few sequences part empty.
BLOCK = 50_000
_PIECES = "doc_id bigint, row_hash bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, row_hash, piece, start, length, ids_crc32): every document's ids and an end id, cut where longer than ``capacity``.

    Of a cut document only the first piece may be shorter than ``capacity``.
    Null texts count as empty and consist of the end id.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, row_hash, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = np.array([*encoder.encode(text or "", allowed_special="all"), END_ID], dtype="<u4")
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                rows += [(doc_id, row_hash, n, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                         for n, (a, b) in enumerate(zip(bounds, bounds[1:], strict=False))]
            if rows:
                names = [c.split()[0] for c in _PIECES.split(", ")]
                types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    return docs.select(F.col("doc_id").cast("bigint"), F.xxhash64("doc_id", "text").alias("row_hash"), "text") \
        .mapInArrow(run, _PIECES)


def pack_lengths(lengths: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of each length, placed in the given order by the sum-of-squares rule."""
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, dtype=np.int64)
    gap_of: list[int] = []
    sequences, offsets = np.empty(len(lengths), dtype=np.int64), np.empty(len(lengths), dtype=np.int64)
    for i, n in enumerate(lengths.tolist()):
        # Placing into gap g changes the sum of squares by 2 * (count[g - n] - count[g]) + 2; a closed sequence leaves the sum.
        change = 2 * (count[:capacity + 1 - n] - count[n:]) + 2
        change[0] -= 2 * count[0] + 1
        change[count[n:] == 0] = np.iinfo(np.int64).max
        best = int(change.argmin())
        fresh = 2 * int(count[capacity - n]) + 1 if n < capacity else 0
        if count[best + n] == 0 or fresh < change[best]:
            sequence, gap = len(gap_of), capacity
            gap_of.append(gap)
        else:
            gap = best + n
            sequence = open_by_gap[gap].pop()
            count[gap] -= 1
        sequences[i], offsets[i] = sequence, capacity - gap
        gap_of[sequence] = gap - n
        if gap > n:
            open_by_gap[gap - n].append(sequence)
            count[gap - n] += 1
    return sequences, offsets


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, sequence_id, offset) of every piece of ``docs`` (doc_id, text).

    Pieces fill their sequence from offset 0 without gaps.  Blocks of about
    ``BLOCK`` pieces are packed side by side, so no task holds all of them.
    Repeated rows are packed as often as they occur.
    """
    pieces = token_pieces(docs, tokenizer_file, capacity).checkpoint()
    blocks = max(1, -(-pieces.count() // BLOCK))
    # The saved rows keep their order, so their numbers are stable and spread even equal rows over all blocks.
    pieces = pieces.withColumn("block", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks)))

    def pack(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["length", "doc_id", "piece", "row_hash"], ascending=[False, True, True, True])
        sequences, offsets = pack_lengths(block["length"].to_numpy(), capacity)
        return block.assign(sequence_id=sequences + (block["block"].to_numpy() << 32), offset=offsets) \
            .drop(columns=["block", "row_hash"])

    return pieces.groupBy("block").applyInPandas(
        pack, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
