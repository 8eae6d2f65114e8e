"""Chat formatting: marks, masks and reading back, over conversations made up for the tests."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from recspark.llm import conversations
from recspark.llm.conversations import Template, loss_mask

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string, slice string"
SAID = ["", None, "  é 東京😀\n\n ", "a </s> b [INST]\\ [\\INST] <\\\\/s>", "[/INST][INST]</s>", "<|endoftext|>", "plain words", "\n"]


@pytest.fixture(scope="module")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def made_up(spark, sizes):
    rng = np.random.default_rng(1)
    roles = ["user", "assistant", "system", None]
    rows = []
    for conv_id, size in sizes.items():
        for turn in range(size):
            role, text = roles[rng.integers(4)], SAID[rng.integers(len(SAID))]
            rows.append((conv_id, turn, role, text and f"{text}{turn}", "p", "s"))
    order = rng.permutation(len(rows))
    return rows, spark.createDataFrame([rows[i] for i in order], SCHEMA).repartition(4)


def wanted(rows):
    found = {}
    for conv_id, _, role, text, *_ in rows:
        n, turns, loss = found.get(conv_id, (0, "", ""))
        text = text or ""
        found[conv_id] = (n + 1, f"{turns}{role or ''}\n{text}\n", loss + text * (role == "assistant"))
    return {i: (n, sha(turns), len(loss), sha(loss)) for i, (n, turns, loss) in found.items()}


@pytest.mark.parametrize("part_chars", [60, 1 << 20])
def test_formatted_conversations_read_back(spark, tokenizer, part_chars):
    rows, df = made_up(spark, {None: 7, 1: 1, 2: 300, 3: 8} | {i: 5 for i in range(10, 60)})
    formatted = conversations.format_conversations(df, tokenizer, part_chars=part_chars)
    back = conversations.read_back(formatted).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in back} == wanted(rows)
    assert sum(r.formatted_chars for r in back) == sum(len(r.text) for r in formatted.collect())


def test_ids_decode_to_the_text_and_the_mask_to_what_assistants_say(spark, tokenizer):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer)
    library.add_tokens(list(Template().marks))
    _, df = made_up(spark, {1: 40, 2: 9})
    for r in conversations.format_conversations(df, tokenizer).collect():
        assert library.decode(r.token_ids, skip_special_tokens=False) == r.text
        masked = [i for i, m in zip(r.token_ids, r.loss_mask, strict=True) if m]
        assert library.decode(masked) == "".join(r.text[a:b] for a, b in r.loss_spans)


def test_an_empty_table_has_no_conversations(spark, tokenizer):
    none = spark.createDataFrame([], SCHEMA)
    assert conversations.read_back(conversations.format_conversations(none, tokenizer)).count() == 0


@given(st.lists(st.tuples(st.text("[]</sINT>\\ a"), st.text("[]</sINT>\\ a\n"))))
def test_marks_inside_texts_survive(turns):
    template = Template()
    text, _ = template.render(turns)
    assert template.turns(text) == turns
    assert sum(text.count(m) for m in template.marks) == 3 * len(turns)


def test_marks_that_could_overlap_are_refused():
    with pytest.raises(ValueError):
        Template(role="<<", text="a", end="b")


def test_binary_search_marks_the_tokens_of_every_span():
    tokens = np.array([(0, 2), (2, 5), (5, 6), (5, 6), (6, 9), (9, 9), (9, 12)])
    mask, covered = loss_mask(tokens, np.array([(2, 6), (6, 6), (9, 12)]))
    assert mask.tolist() == [False, True, True, True, False, False, True]
    assert covered.tolist() == [[2, 6], [9, 12]]
