"""End-to-end tests for the corpus pipeline, checking each stage's output. All texts are synthetic."""

import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.comparison import assert_rows_equal
from tests.llm.samples import documents, generate_text
from viewledger.llm import packing, queries
from viewledger.llm.storage import materialise
from viewledger.llm.tokens import get_vocabulary_path

LONG = generate_text(1, 20_000)
ADDRESS = "kari@mail.example.org"
DOCUMENT_ROWS = [
    *[(1, LONG, "aa", "web"), (2, f"{LONG} ta", "aa", "web"), (3, LONG, None, None)],
    *[(4, f"{generate_text(4, 50, 'bb')} {ADDRESS}", "bb", "books")] * 2,
    (None, generate_text(5, 50, "cc"), "cc", None),
    *[
        (6, None, "aa", "web"),
        (7, "", "aa", "web"),
        (8, "1 2 3", None, "web"),
        (9, "ωμέγα"),
    ],
]


@pytest.fixture(scope="module")
def after(spark):
    docs = documents(spark, DOCUMENT_ROWS).withColumn(
        "n_chars", length("text").cast("long")
    )
    input_dtypes, rows_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialise(stage(spark, docs, "unused"), name)
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def ids(rows) -> Counter:
    return Counter(row.doc_id for row in rows)


def test_language_filter_drops_unidentified_texts(after):
    assert ids(after["language_id"]) == Counter([1, 2, 3, 4, 4, None])


def test_dedup_keeps_one_document_per_cluster(after):
    assert ids(after["simhash_near_dedup"]) == Counter([1, 4, None])


def test_pseudonymisation_changes_only_rows_with_pii(after):
    (changed_row,) = set(after["pii_surrogates"]) - set(after["simhash_near_dedup"])
    assert len(after["pii_surrogates"]) == 3
    assert (
        changed_row.doc_id == 4
        and "@" in changed_row.text
        and ADDRESS not in changed_row.text
    )


def test_mix_upsamples_small_sources_and_grows_word_count_by_50_percent(after):
    assert ids(after["source_mix"]) == Counter([1, 4, None] * 2)
    assert sum(len(row.text.split()) for row in after["source_mix"]) == round(
        1.5 * 20_101
    )
    assert all(row.n_chars == len(row.text) for row in after["source_mix"])


def test_every_mixed_row_is_packed(after):
    first_pieces = [row for row in after["sequence_packing"] if row.piece == 0]
    assert ids(first_pieces) == ids(after["source_mix"])


def test_sequences_contain_all_tokens_of_mixed_texts(spark, after):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(queries.VOCABULARY))
    expected = Counter()
    for row in after["source_mix"]:
        token_ids = [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0]
        piece_ends = range(len(token_ids), 0, -2048)
        expected.update(
            (row.doc_id, *token_ids[max(end - 2048, 0) : end]) for end in piece_ends
        )

    packed_rows = after["sequence_packing"]
    actual = Counter()
    assert all(zlib.crc32(row.ids) == row.ids_crc32 for row in packed_rows)
    for row in packing.assemble_sequences(spark.createDataFrame(packed_rows)).collect():
        pieces = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths)[:-1])
        actual.update(
            (doc_id, *piece.tolist()) for doc_id, piece in zip(row.doc_ids, pieces)
        )
    assert actual == expected


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
