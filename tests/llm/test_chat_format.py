"""Formatting conversations and reading them back.  All chat turns are made up for the test."""

import os

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from leadmend.llm.chat_format import CONTROL, escape, format_conversations, learned_tokens, parse, read_back, render, unescape

PIECES = st.lists(st.sampled_from([*CONTROL, "\\", "<", "[", "<\\", "s>", "|turn|>", "a", " ", "\n", "é", "\U0001f600"]), max_size=12)


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(deadline=None, max_examples=300)
@given(st.lists(st.tuples(PIECES.map("".join), PIECES.map("".join)), max_size=4))
def test_any_turns_can_be_read_back(turns):
    for text in (t for turn in turns for t in turn):
        assert unescape(escape(text)) == text
        assert not any(c in escape(text) for c in CONTROL)
    assert parse(render(turns)[0]) == turns


def test_token_search_takes_exactly_the_tokens_inside():
    offsets = np.array([[0, 4], [4, 5], [4, 5], [5, 9], [9, 12], [12, 13]])
    assert learned_tokens(offsets, [(4, 9), (12, 13)]).tolist() == [False, True, True, True, False, True]
    assert not learned_tokens(offsets, []).any()


def test_mask_covers_each_assistant_text_once(spark):
    rows = [(1, 1, "assistant", "  two\n lines \n"), (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "</s>[INST] ok [/INST]"),
            (2, 0, None, None), (2, 1, "assistant", None), (2, 1, "assistant", ""), (3, 0, "assistant", "é\U0001f600" * 3000),
            (3, 0, "assistant", "é\U0001f600" * 3000), (None, None, "user", "<|end|>"), (4, 0, "user", "<\\s> <|endoftext|>")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, formatted string")
    formatted = format_conversations(turns, tokenizer_file())
    found = {r.conv_id: (list(zip(r.roles, r.texts, strict=True)), r.learned_texts) for r in read_back(formatted, tokenizer_file()).collect()}
    for conv in {r[0] for r in rows}:
        own = sorted((r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        assert found[conv] == ([(role, text) for _, role, text in own], [t for _, role, t in own if role == "assistant" and t])
    assert format_conversations(turns.limit(0), tokenizer_file()).count() == 0
