"""Tests that token counts and ids match the tokenizer libraries' output on unsplit texts."""

from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal
from tests.llm.samples import documents, generate_text
from tests.plan_shapes import get_plan_operators
from viewledger.llm import queries
from viewledger.llm.tokens import CachingEncoder, get_vocabulary_path, with_token_counts

VOCABULARIES = ("byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model")
FRAGMENTS = [
    *[
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\xa0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        "\0",
    ],
    *[
        "a",
        "The",
        "it",
        "'s",
        "'",
        "é",
        "à",
        "e\u0301",
        "漢字",
        "🙂",
        "12",
        ".",
        ",",
        "<|endoftext|>",
    ],
]


@cache
def library_encoder(name: str):
    path = get_vocabulary_path(name)
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=path).encode
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name: str, batch_bytes: int) -> CachingEncoder:
    path = Path(get_vocabulary_path(name))
    return CachingEncoder(path.suffix, path.read_bytes(), batch_bytes)


@pytest.mark.parametrize("name", VOCABULARIES)
@pytest.mark.parametrize("batch_bytes", [7, 4096])
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=5)
)
def test_splitting_preserves_token_ids(name, batch_bytes, texts):
    expected = list(map(library_encoder(name), texts))
    column = pa.array(["skipped", *texts], pa.string())[1:]
    assert [ids.tolist() for ids in encoder(name, batch_bytes).ids(column)] == expected
    assert encoder(name, batch_bytes).lengths(column).tolist() == list(
        map(len, expected)
    )


@pytest.mark.parametrize("name", VOCABULARIES)
def test_long_text_is_tokenized_in_small_batches(name, monkeypatch):
    monkeypatch.setattr("viewledger.llm.tokens._MEMORY_BYTES", 20_000)
    text, batch_sizes = generate_text(1, 30_000), []
    original_encode_batch = encoder(name, 4096)._encode_batch

    def spy_encode_batch(texts: list[str]) -> list[list[int]]:
        batch_sizes.append(sum(map(len, texts)))
        return original_encode_batch(texts)

    monkeypatch.setattr(encoder(name, 4096), "_encode_batch", spy_encode_batch)
    assert next(encoder(name, 4096).ids(pa.array([text]))).tolist() == library_encoder(
        name
    )(text)
    assert max(batch_sizes) < 4096


def test_edge_case_rows_keep_their_columns_and_are_not_shuffled(spark):
    texts = [
        None,
        "",
        " ",
        "twice",
        "twice",
        "x" * 9000,
        generate_text(2, 20_000),
        "a <|endoftext|> b",
    ]
    rows = [(None if i == 2 else i // 2, text) for i, text in enumerate(texts)]
    docs = documents(spark, rows)
    counts_df = with_token_counts(
        docs, get_vocabulary_path(VOCABULARIES[0]), batch_bytes=1000
    )
    encode = library_encoder(VOCABULARIES[0])
    expected = [(doc_id, text, len(encode(text or ""))) for doc_id, text in rows]
    assert_rows_equal(counts_df.select("doc_id", "text", "n_tokens"), expected)
    assert counts_df.columns == [*docs.columns, "n_tokens"]
    assert "Exchange" not in get_plan_operators(counts_df)
    assert_rows_equal(
        with_token_counts(documents(spark, []), get_vocabulary_path(VOCABULARIES[0])),
        [],
    )


def test_rejects_unsupported_vocabulary_format(spark):
    with pytest.raises(ValueError, match=".json or .model"):
        with_token_counts(documents(spark, []), "ranks.txt")


def test_query_counts_tokens_for_every_sample_document(spark, data_dirs):
    expected = []
    for row in queries.read_table(spark, data_dirs["sample"], "documents").collect():
        num_tokens = len(library_encoder(queries.VOCABULARY)(row.text))
        expected.append(
            (row.doc_id, len(row.text.encode()), num_tokens, num_tokens > 1024)
        )
    assert_rows_equal(queries.token_counts(spark, data_dirs["sample"]), expected)
