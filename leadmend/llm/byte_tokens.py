"""A fast encoder for byte-level tokenizer files.

The ids are those of the ``tokenizers`` library, at about a quarter of its cost.
"""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

# How byte-level tokenizers part a text before merging: contractions, words, numbers, other signs, white space.
_PARTS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the file: printable Latin-1 for itself, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_encoder(tokenizer_file: str) -> tiktoken.Encoding:
    """The encoder for ``tokenizer_file``, kept by the worker from task to task.

    ``encode(text, allowed_special="all")`` gives a text's ids.  Only files whose ids follow
    the order of their merges can be used.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = json.load(file)
    letters, special = _byte_letters(), {t["content"]: t["id"] for t in content["added_tokens"]}
    vocabulary = {token: n for token, n in content["model"]["vocab"].items() if token not in special}
    merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in content["model"]["merges"]]
    if merged != list(range(256, 256 + len(merged))):
        raise ValueError(f"the ids of {tokenizer_file} don't follow its merges")
    ranks = {bytes(letters[c] for c in token): n for token, n in vocabulary.items()}
    return tiktoken.Encoding("byte-level", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens=special)


def token_bytes(encoder: tiktoken.Encoding) -> np.ndarray:
    """How many bytes of the text each id stands for."""
    sizes = np.zeros(encoder.n_vocab, dtype=np.int64)
    for token in [*encoder.token_byte_values(), *(t.encode() for t in encoder.special_tokens_set)]:
        sizes[encoder.encode_single_token(token)] = len(token)
    return sizes
