from random import Random

import numpy as np
import pytest
import tiktoken
from pyspark.sql.functions import col

from quayside.llm.byte_bpe import (
    SPLIT_PATTERN,
    BacktrackingEncoder,
    BytePairCodec,
    read_ranks,
    token_round_trip,
    build_vocabulary_tables,
    with_token_ids,
)
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    add_colliding_columns,
    documents,
    read_stored_rows,
)
from tests.support import assert_same_rows


def make_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def assert_same_ids(ranks: dict[bytes, int], texts: list[str]) -> None:
    encoder = BacktrackingEncoder(*build_vocabulary_tables(ranks), SPLIT_PATTERN)
    reference_encode = make_reference_encoder(ranks)
    for text in texts:
        assert np.frombuffer(
            encoder.encode(text.encode()), "<u4"
        ).tolist() == reference_encode(text), text


@pytest.fixture(scope="module")
def ranks(tokenizer_dir) -> dict[bytes, int]:
    return read_ranks(tokenizer_dir / "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def codec(spark, ranks) -> BytePairCodec:
    return BytePairCodec(spark, ranks)


def test_concatenated_tokens_and_long_runs_match_tiktoken(ranks):
    rng = Random(7)
    tokens = [token.decode(errors="ignore").strip() for token in ranks]
    texts = ["".join(rng.choices(tokens, k=6)) for _ in range(5000)]
    texts += [
        pattern * count
        for pattern in ("a", "ab", "=", "-", " ", "\n", "0", "😀")
        for count in range(140)
    ]
    assert_same_ids(
        ranks, [*texts, "x" * 100_000, "it's <|endoftext|> \x1c\x85\xa0  you'LL"]
    )


def test_arbitrary_rank_orders_match_tiktoken():
    rng = Random(8)

    def generate_word(max_length: int) -> str:
        return "".join(rng.choices("abc", k=rng.randint(2, max_length)))

    for _ in range(100):
        tokens = [bytes([byte]) for byte in range(256)] + [
            generate_word(5).encode() for _ in range(40)
        ]
        ranks = {token: rank for rank, token in enumerate(dict.fromkeys(tokens))}
        assert_same_ids(ranks, [generate_word(30) for _ in range(50)])


def test_edge_case_rows_round_trip(spark, codec, ranks):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "x"), (None, "word " * 200_000)]
    encoded_df = with_token_ids(add_colliding_columns(documents(spark, rows)), codec)
    actual = encoded_df.withColumn("back", codec.decode(col("token_ids"))).collect()
    reference_encode = make_reference_encoder(ranks)
    assert len(actual) == len(rows)
    for row in actual:
        assert row.token_ids == reference_encode(
            row.text or ""
        ) and row.n_tokens == len(row.token_ids)
        assert row.back.decode() == (row.text or "")
    assert_colliding_columns_preserved(actual)


def test_unknown_ids_decode_to_null(spark, codec):
    ids_df = spark.sql(
        "SELECT explode(array(array(0), array(0, -1), array(99999), NULL)) AS ids"
    )
    assert_same_rows(ids_df.select(codec.decode(col("ids"))), [(b"!",), *[(None,)] * 3])


def test_empty_input_returns_no_rows(spark, codec):
    assert with_token_ids(documents(spark, []), codec).collect() == []


def test_rejects_vocabulary_missing_single_byte_tokens(spark):
    with pytest.raises(ValueError, match="every single byte"):
        BytePairCodec(spark, {b"a": 0})


def test_sample_corpus_matches_tiktoken(spark, sample_dir, ranks):
    reference_encode = make_reference_encoder(ranks)
    expected = []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id, text"):
        ids = np.array(reference_encode(text), "<u4")
        expected.append((doc_id, len(ids), sha256(ids.tobytes()), sha256(text)))
    assert_same_rows(token_round_trip(spark, sample_dir), expected)
