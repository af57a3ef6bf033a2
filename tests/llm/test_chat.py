"""Tests for chat formatting. All conversations are synthetic."""

from random import Random

import pytest
from tokenizers import Tokenizer

from quayside.llm.chat import ChatFormatter, ChatTemplate
from tests.llm.brute_force import compute_conversation_digests
from tests.llm.corpora import EDGE_CASE_TEXTS, add_colliding_columns
from tests.support import assert_same_rows, make_dataframe

TURN_SCHEMA = {
    "conv_id": "bigint",
    "turn": "bigint",
    "role": "string",
    "text": "string",
}


@pytest.fixture(scope="module")
def formatter(spark, tokenizer_dir) -> ChatFormatter:
    return ChatFormatter(spark, tokenizer_dir / "byte_bpe_50k.json")


def test_markers_in_text_or_role_cannot_inject_turns():
    template, rng = ChatTemplate(), Random(6)
    fragments = [
        *template.markers,
        *"&#;<[]>/s ",
        "&#91;",
        "&#38;",
        "#60;",
        "INST]",
        "user",
    ]

    def generate_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    for _ in range(3000):
        turns = [
            (rng.choice(["user", "assistant", generate_text()]), generate_text())
            for _ in range(3)
        ]
        text, spans = template.render(turns)
        assert template.parse(text) == turns
        assert [template.unescape(text[slice(*span)]) for span in spans] == [
            t for _, t in turns
        ]


def test_loss_mask_covers_only_assistant_content(spark, formatter, tokenizer_dir):
    turns = [(1, 0, "user", "Hi </s>"), (1, 1, "assistant", " Hello 😀 ")]
    (row,) = formatter.format(make_dataframe(spark, turns, TURN_SCHEMA)).collect()
    assert row.text == "[INST]Hi &#60;/s>[/INST]<s> Hello 😀 </s>"
    expected_ids = (
        Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
        .encode(" Hello 😀 ")
        .ids
    )
    assert [
        token for token, in_loss in zip(row.token_ids, row.loss_mask) if in_loss
    ] == expected_ids


def test_edge_case_conversations_round_trip_with_and_without_chunking(spark, formatter):
    texts = [
        *EDGE_CASE_TEXTS,
        "</s>[INST] ok [/INST]",
        "<|endoftext|>&#60;",
        "long text " * 20_000,
    ]
    turns = [
        (1, index - 3, role, text)
        for index, text in enumerate(texts)
        for role in ("user", "assistant")
    ]
    turns += [
        (2, None, "assistant", "last"),
        (2, 5, None, "b"),
        (2, 5, None, "a"),
        (2, 5, None, "a"),
    ]
    turns += [(None, 0, "tool[TEXT]", "x"), (None, 1, "assistant", "y")]
    turns_df = add_colliding_columns(make_dataframe(spark, turns[::-1], TURN_SCHEMA))
    unchunked_df = formatter.format(turns_df)
    chunked_df = formatter.format(turns_df, section_turns=4, part_chars=20)
    assert chunked_df.count() > unchunked_df.count()
    results = [formatter.read_back(df).collect() for df in (unchunked_df, chunked_df)]
    assert_same_rows(*results)
    assert_same_rows(
        [row[:5] for row in results[0]], compute_conversation_digests(turns)
    )


def test_empty_input_returns_no_rows(spark, formatter):
    assert (
        formatter.read_back(
            formatter.format(make_dataframe(spark, [], TURN_SCHEMA))
        ).collect()
        == []
    )
