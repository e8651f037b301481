"""Conversations as training examples: one text, its tokens, and a mask of the tokens to learn from.

A conversation is rendered whole and encoded once.  The encoder reports which
characters each token covers, and binary search finds the tokens of every
assistant text.  The markers between turns are tokens of their own, so no token
lies half inside a text.

A text may hold the markers, or control strings of other chat formats.  Each gets
a backslash after its first character, which :func:`unescape` takes out again.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Before a role, between role and text, and after a text.
TURN, TEXT, END = MARKERS = ("<|turn|>", "<|text|>", "<|end|>")
#: Control strings of common chat formats.  "<" and "[" only begin one, so no two can overlap.
CONTROL = (*MARKERS, "<s>", "</s>", "[INST]", "[/INST]", "<SYS>>", "</SYS>>", "<|im_start|>", "<|im_end|>", "<|endoftext|>")
LEARNED_ROLE = "assistant"

_PLAIN = re.compile("|".join(rf"{re.escape(c[0])}\\*{re.escape(c[1:])}" for c in CONTROL))
_ESCAPED = re.compile("|".join(rf"{re.escape(c[0])}\\+{re.escape(c[1:])}" for c in CONTROL))
_TURN = re.compile(rf"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)
#: Conversations encoded before their result is handed on.
_CHUNK = 256
_FORMATTED = "conv_id bigint, n_turns bigint, formatted string, token_ids array<int>, learned array<boolean>"


def escape(text: str) -> str:
    """``text`` with no control string left in it."""
    return _PLAIN.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    """The text that :func:`escape` was given."""
    return _ESCAPED.sub(lambda m: m[0][0] + m[0][2:], text)


def render(turns: list[tuple[str | None, str | None]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and where the texts to learn from begin and end in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role or '')}{TEXT}", escape(text or "")
        if role == LEARNED_ROLE and body:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) of every turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def learned_tokens(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in one of the sorted ``spans``; ``offsets`` holds each token's first and last character, ascending."""
    mask = np.zeros(len(offsets), dtype=bool)
    if spans:
        bounds = np.array(spans)
        first = np.searchsorted(offsets[:, 1], bounds[:, 0], side="right")
        last = np.searchsorted(offsets[:, 0], bounds[:, 1], side="left")
        for a, b in zip(first, last, strict=True):
            mask[a:b] = True
    return mask


def load_tokenizer(tokenizer_file: str):
    """The byte-level tokenizer of ``tokenizer_file`` with the markers as additional tokens."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
    from tokenizers import AddedToken, Tokenizer, pre_tokenizers
    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, trim_offsets=False)
    tokenizer.add_special_tokens([AddedToken(m, normalized=False, special=True) for m in MARKERS])
    return tokenizer


def format_conversations(turns: DataFrame, tokenizer_file: str) -> DataFrame:
    """(conv_id, n_turns, formatted, token_ids, learned) for every conversation of ``turns`` (conv_id, turn, role, text).

    ``learned`` marks the tokens of assistant texts, markers excluded.  A null
    role or text counts as empty.  Rows with the same turn number follow by role and
    text, null first, and repeated rows stay repeated.  Rows without a conv_id form one
    conversation.  An empty table gives an empty result; other columns are
    ignored.  A conversation is one training example, so it has to fit in a row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        for batch in batches:
            for at in range(0, batch.num_rows, _CHUNK):
                part = batch.slice(at, _CHUNK)
                counts, texts, ids, masks = [], [], [], []
                for rows in part.column(1).to_pylist():
                    formatted, spans = render([(row["role"], row["text"]) for row in rows])
                    encoded = tokenizer.encode(formatted, add_special_tokens=False)
                    counts.append(len(rows))
                    texts.append(formatted)
                    ids.append(encoded.ids)
                    masks.append(learned_tokens(np.array(encoded.offsets, dtype=np.int64), spans))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts, pa.int64()), pa.array(texts, pa.string()),
                     pa.array(ids, pa.list_(pa.int32())), pa.array(masks, pa.list_(pa.bool_()))],
                    [c.split()[0] for c in _FORMATTED.split(", ")])

    whole = turns.select(F.col("conv_id").cast("bigint"), F.struct("turn", "role", "text").alias("row")) \
        .groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return whole.mapInArrow(run, _FORMATTED)


def read_back(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """(conv_id, formatted_chars, roles, texts, learned_texts): the turns of formatted conversations, and the texts under the mask.

    ``learned_texts`` comes from the token ids alone, one text for each run of
    marked tokens, so it shows what a model would be trained on.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        for batch in batches:
            sizes, roles, texts, learned = [], [], [], []
            for text, ids, mask in zip(*(c.to_pylist() for c in batch.columns[1:]), strict=True):
                turns = parse(text)
                sizes.append(len(text))
                roles.append([r for r, _ in turns])
                texts.append([t for _, t in turns])
                edges = np.flatnonzero(np.diff(np.array([False, *mask, False], dtype=np.int8)))
                learned.append([unescape(tokenizer.decode(ids[a:b], skip_special_tokens=False))
                                for a, b in zip(edges[::2], edges[1::2], strict=True)])
            strings = pa.list_(pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *(pa.array(c, strings) for c in (roles, texts, learned))],
                ["conv_id", "formatted_chars", "roles", "texts", "learned_texts"])

    return formatted.select("conv_id", "formatted", "token_ids", "learned").mapInArrow(
        run, "conv_id bigint, formatted_chars bigint, roles array<string>, texts array<string>, learned_texts array<string>")
