"""The fast encoder gives the ids of the ``tokenizers`` library.  All texts are made up for the test."""

import os
import random
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, processors

from leadmend.llm.byte_tokens import load_encoder
from leadmend.llm.token_counts import section_tokens

PIECES = [" ", "  ", "\n", "\r\n", "\t", "\x1c", "\x85", "\xa0", " ", ".", "...", "'s", "'S", "'re", "'", "word", "Word", "Été", "12", "²",
          "<|endoftext|>", "<|", "\U0001f600", "é", "日本", "\x00"]


@pytest.fixture(scope="module")
def encoders():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    reference, fast = Tokenizer.from_file(path), load_encoder(path)
    return (lambda t: reference.encode(t, add_special_tokens=False).ids), (lambda t: fast.encode(t, allowed_special="all"))


@settings(deadline=None, max_examples=2000)
@given(text=st.lists(st.sampled_from(PIECES) | st.text(max_size=3), max_size=12).map("".join))
def test_any_text_has_the_same_ids(encoders, text):
    assert encoders[1](text) == encoders[0](text)


@pytest.mark.parametrize("text", ["a" * 20_000, " " * 20_000 + "x", "\n " * 10_000, "=" * 20_000, "word " * 20_000])
def test_long_texts_have_the_same_ids(encoders, text):
    assert encoders[1](text) == encoders[0](text)


def test_very_long_runs_are_encoded(encoders):
    assert all(encoders[1](c * 2_000_000) for c in (" ", "a", "=", "\n"))


@pytest.fixture(scope="module")
def reference():
    """The ``tokenizers`` library, with tokens that begin at their white space."""
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).offsets


def test_tokens_are_counted_in_the_line_they_begin_in(spark, reference):
    rng = random.Random(4)
    texts = ["".join(rng.choices([*PIECES, "\n", "\n\n"], k=rng.randrange(40))) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.section): r.n_tokens for r in section_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).collect()}
    for i, text in enumerate(texts):
        expected = Counter(text.count("\n", 0, start) for start, _ in reference(text))
        assert [found.pop((i, n)) for n in range(text.count("\n") + 1)] == [expected[n] for n in range(text.count("\n") + 1)]
    assert not found


def test_counting_tokens_costs_less_than_the_reference_encoder(spark, reference):
    rng = random.Random(6)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randrange(3, 12))) for _ in range(200_000)]
    texts = [" ".join(rng.choices(words, k=400)) for _ in range(4000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1).checkpoint()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    section_tokens(docs.limit(1), path).collect()
    started = time.perf_counter()
    section_tokens(docs, path).agg({"n_tokens": "sum"}).collect()
    counted = time.perf_counter()
    for text in texts:
        reference(text)
    encoded = time.perf_counter() - counted
    print(f"counting {counted - started:.2f} s, reference {encoded:.2f} s")
    assert counted - started < encoded
