"""Token counts per section of a text, from one encoding of the whole document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadmend.llm.byte_tokens import load_encoder, token_bytes


def section_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    r"""(doc_id, section, start, end, n_tokens) for every line of ``docs`` (doc_id, text).

    Each document is encoded once, so that its counts add up to its length in
    tokens.  A token belongs to the line that holds its first character, also
    when it runs over into later lines; a line holds its closing \n.  ``section``
    counts from 0, and ``start`` and ``end`` (exclusive) are code points.  A null
    or empty text is one empty section without tokens.  Repeated rows are each
    returned.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer_file)
        sizes = token_bytes(encoder)
        names = ["doc_id", "section", "start", "end", "n_tokens"]
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                columns: list[list[np.ndarray]] = [[] for _ in names[1:]]
                rows = []
                for i, text in enumerate(part.column(1).to_pylist()):
                    lines = (text or "").split("\n")
                    ends = np.cumsum([len(line) + 1 for line in lines])
                    ends[-1] -= 1
                    starts = np.concatenate([[0], ends[:-1]])
                    size = sizes[encoder.encode_to_numpy(text or "", allowed_special="all")]
                    breaks = np.flatnonzero(np.frombuffer((text or "").encode(), dtype=np.uint8) == ord("\n"))
                    line_of = np.searchsorted(breaks, np.cumsum(size) - size)  # by the byte that each token begins with
                    rows.append(np.full(len(lines), i))
                    for column, values in zip(columns, (
                            np.arange(len(lines)), starts, ends, np.bincount(line_of, minlength=len(lines))), strict=True):
                        column.append(values)
                if rows:
                    ids = part.column(0).take(pa.array(np.concatenate(rows)))
                    yield pa.RecordBatch.from_arrays(
                        [ids, *(pa.array(np.concatenate(c).astype(np.int64)) for c in columns)], names)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, section bigint, start bigint, end bigint, n_tokens bigint")
