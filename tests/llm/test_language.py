"""Tests for language identification, using a reference implementation and held-out texts."""

import re
from collections import Counter

import pytest

from tests.comparison import assert_rows_equal
from tests.llm.samples import documents, generate_text
from viewledger.llm import language, queries

LANGUAGES = ("aa", "bb", "cc")
TRAINING_ROWS = [
    (doc_id, generate_text(doc_id, 150, lang), lang)
    for doc_id, lang in enumerate(LANGUAGES * 2)
]
SIZE, TEXT_SIZE = 120, 40


def reference_profile(texts: list[str], size: int) -> list[str]:
    counts = Counter(
        padded[start : start + length]
        for word in re.findall(r"[^\W\d_]+", " ".join(texts).lower())
        for padded in [f" {word} "]
        for length in (1, 2, 3, 4)
        for start in range(len(padded) - length + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def reference_prediction(text: str) -> tuple[str, float]:
    text_profile = reference_profile([text], TEXT_SIZE)
    distances = []
    for name in LANGUAGES:
        lang_profile = reference_profile(
            [text for _, text, lang in TRAINING_ROWS if lang == name], SIZE
        )
        rank_diffs = (
            abs(lang_profile.index(g) - rank) if g in lang_profile else SIZE
            for rank, g in enumerate(text_profile)
        )
        distances.append((sum(rank_diffs), name))
    distance, name = min(distances)
    return (
        (name, 1 - distance / (SIZE * len(text_profile)))
        if text_profile
        else ("und", 0.0)
    )


@pytest.fixture(scope="module")
def profiles(spark):
    unusable_rows = [
        (7, None, "dd"),
        (8, "123 ...", "ee"),
        (9, generate_text(9, 50), None),
    ]
    return language.learn_profiles(
        documents(spark, TRAINING_ROWS + unusable_rows), SIZE
    )


def test_predictions_match_reference_implementation(spark, profiles):
    texts = [
        generate_text(20 + num_words, num_words, lang)
        for lang in LANGUAGES
        for num_words in (1, 4, 300)
    ]
    texts += [None, "", " 12 ?!", "KaRi-MO,ta", "ωωω", "twice", "twice"]
    docs = documents(spark, [(None, text) for text in texts])
    predictions_df = language.with_language(docs, profiles, TEXT_SIZE)
    expected = [(text, *reference_prediction(text or "")) for text in texts]
    assert profiles.languages == LANGUAGES
    assert_rows_equal(predictions_df.select("text", "lang_pred", "score"), expected)


def test_ngram_counts_are_independent_of_chunk_size(profiles, monkeypatch):
    text = f"{generate_text(1, 300, 'aa')} {generate_text(2, 900, 'bb')} \U00020000"
    expected = [part.tolist() for part in language.count_ngrams(text)]
    monkeypatch.setattr(language, "_CHUNK_CHARS", 101)
    assert [part.tolist() for part in language.count_ngrams(text)] == expected
    assert profiles.identify(text, TEXT_SIZE)[0] == "bb"
    assert profiles.identify("\U00020000", TEXT_SIZE) == ("aa", 0.0)


def test_filter_keeps_known_language_rows_unchanged(spark, profiles):
    valid_rows = [
        (1, generate_text(31, 3, "aa"), "wrong label"),
        (2, generate_text(32, 80, "cc")),
    ]
    docs = documents(spark, [*valid_rows, (3, None), (4, "42"), (5, "ωμέγα άλφα")])
    assert_rows_equal(
        language.filter_by_language(docs, profiles),
        documents(spark, valid_rows).collect(),
    )
    assert_rows_equal(
        language.filter_by_language(docs, profiles, ["cc"]).select("doc_id"), [(2,)]
    )


def test_language_is_undetermined_without_training_data(spark):
    empty_profiles = language.learn_profiles(documents(spark, []))
    predictions_df = language.with_language(
        documents(spark, [(1, "words")]), empty_profiles
    )
    assert_rows_equal(predictions_df.select("lang_pred", "score"), [("und", 0.0)])


def test_accuracy_on_held_out_sample_documents(spark, data_dirs):
    docs = queries.read_table(spark, data_dirs["sample"], "documents")
    rows = (
        queries.language_id(spark, data_dirs["sample"]).join(docs, "doc_id").collect()
    )
    held_out_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert 0.2 < len(held_out_correct) / len(rows) < 0.3
    assert sum(held_out_correct) >= 0.98 * len(held_out_correct)
    assert all(0 <= row.score <= 1 for row in rows)
