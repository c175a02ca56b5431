"""Language identification using rank-order profiles of character n-grams.

A profile ranks the most frequent n-grams of a text or language. A text is assigned the language
whose profile has the smallest out-of-place distance from its own. The method is from Cavnar and
Trenkle, "N-Gram-Based Text Categorization" (1994).

N-grams are 1 to 4 characters of a lowercased, space-padded word. Each is packed into one integer,
16 bits per character, so that they can be counted by sorting and ties break alphabetically.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, make_valid_utf8, struct

from viewledger.llm.storage import limit_arrow_batch_size, materialise
from viewledger.operators.ranking import magnitude_bucket, with_ranks

UNDETERMINED = "und"

_BLANK = 0x20
_LONGEST = 4
_CHUNK_CHARS = 1 << 18
_IS_LETTER = np.array([chr(code).isalpha() for code in range(1 << 16)])

NgramCounts = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageProfiles:
    """Learned profiles: ``ranks[i, j]`` is the rank of ``ngrams[i]`` in ``languages[j]``, or -1."""

    languages: tuple[str, ...]
    ngrams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(self, text: str | None, text_profile_size: int) -> tuple[str, float]:
        """Return the closest language and its score, ``1 - distance / maximum possible distance``."""
        ngrams, counts = count_ngrams(text or "")
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        # Pack (count, index) pairs so a single sort orders by descending count, then alphabetically.
        sort_keys = np.sort((-counts << 32) | np.arange(len(counts)))[
            :text_profile_size
        ]
        top_ngrams = ngrams[sort_keys & 0xFFFFFFFF]
        indices = np.minimum(
            np.searchsorted(self.ngrams, top_ngrams), len(self.ngrams) - 1
        )
        ranks = self.ranks[indices]
        in_profile = (self.ngrams[indices] == top_ngrams)[:, None] & (ranks >= 0)
        penalty = max(self.size, text_profile_size)
        rank_diffs = np.abs(ranks - np.arange(len(top_ngrams))[:, None])
        distances = np.where(in_profile, rank_diffs, penalty).sum(axis=0)
        best_idx = int(distances.argmin())
        return self.languages[best_idx], 1.0 - float(distances[best_idx]) / (
            penalty * len(top_ngrams)
        )


def learn_profiles(
    labelled_df: DataFrame, size: int = 1000, max_languages: int = 500
) -> LanguageProfiles:
    """Learn the ``size`` most frequent n-grams of each ``lang`` from all of its ``text``.

    Rows with a null language or no letters are ignored; duplicate rows are counted each time.
    Counts are pre-aggregated before the shuffle, which is keyed by n-gram, so a dominant language
    does not cause skew. Only the profiles are collected to the driver. Raises ``ValueError`` if
    there are more than ``max_languages`` languages.
    """
    limit_arrow_batch_size(labelled_df.sparkSession)
    texts_df = labelled_df.select(
        col("lang").cast("string"), make_valid_utf8("text")
    ).dropna()
    counts_df = (
        texts_df.mapInArrow(_count_by_language, "lang string, ngram long, n long")
        .groupBy("lang", "ngram")
        .agg((-F.sum("n")).alias("rarity"), lit(1).alias("copies"))
    )
    # Comparing n-grams as unsigned integers sorts them alphabetically.
    order_by = ("rarity", col("ngram") < 0, "ngram")
    bucket = magnitude_bucket("rarity", 8)
    top_df = with_ranks(
        materialise(counts_df, "ngrams"), ["lang"], bucket, order_by, f"ahead < {size}"
    )
    table = top_df.limit(max_languages * size + 1).toArrow()

    languages, col_idx = np.unique(
        np.array(table["lang"].to_pylist(), object), return_inverse=True
    )
    if len(languages) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")
    ngrams, row_idx = np.unique(
        table["ngram"].to_numpy().view(np.uint64), return_inverse=True
    )
    ranks = np.full((len(ngrams), len(languages)), -1, np.min_scalar_type(-size))
    ranks[row_idx, col_idx] = table["ahead"].to_numpy()
    return LanguageProfiles(tuple(languages), ngrams, ranks, size)


def with_language(
    docs: DataFrame, profiles: LanguageProfiles, text_profile_size: int = 300
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) columns, predicted from the full ``text`` alone.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if no language
    was learned. Ties go to the first language in code point order. Row order and existing columns
    are preserved, except that ``lang_pred`` and ``score`` are overwritten. No shuffle is needed.
    """
    limit_arrow_batch_size(docs.sparkSession)

    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        predictions = [
            profiles.identify(text.as_py(), text_profile_size) for text in texts
        ]
        return pa.array(
            predictions, pa.struct({"lang_pred": pa.string(), "score": pa.float64()})
        )

    prediction = identify(make_valid_utf8("text"))
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Iterable[str] | None = None,
    min_score: float = 0.05,
) -> DataFrame:
    """Return the rows, unchanged, whose text is in one of ``languages`` (default: all learned ones).

    Texts that are null, have no letters or score below ``min_score`` are dropped. The default
    threshold drops texts that share almost no n-grams with any learned language.
    """
    allowed_languages = list(profiles.languages if languages is None else languages)
    scored_df = with_language(docs.select(struct("*").alias("row"), "text"), profiles)
    is_accepted = col("lang_pred").isin(allowed_languages) & (col("score") >= min_score)
    return scored_df.filter(is_accepted).select("row.*")


def count_ngrams(text: str) -> NgramCounts:
    """Return a text's sorted distinct n-grams and their counts. Long texts are processed in chunks."""
    text = f" {unicodedata.normalize('NFC', text).lower()} "
    counts = _count_chunk_ngrams(text[: _CHUNK_CHARS + _LONGEST - 1])
    for start in range(_CHUNK_CHARS, len(text), _CHUNK_CHARS):
        counts = _merge_counts(
            [
                counts,
                _count_chunk_ngrams(text[start : start + _CHUNK_CHARS + _LONGEST - 1]),
            ]
        )
    return counts


def _count_chunk_ngrams(chunk: str) -> NgramCounts:
    """Count the n-grams that start in the first ``_CHUNK_CHARS`` characters."""
    code_units = _encode_letters(chunk + " " * (_LONGEST - 1))
    is_letter = code_units != _BLANK
    n = min(len(chunk), _CHUNK_CHARS)
    packed = code_units[:n] << 48
    ngram_arrays = [packed.compress(is_letter[:n])]
    is_valid = is_letter[:n] | is_letter[1 : n + 1]
    for offset in range(1, _LONGEST):
        packed |= code_units[offset : n + offset] << (48 - 16 * offset)
        ngram_arrays.append(packed.compress(is_valid))
        is_valid &= is_letter[offset : n + offset]
    return np.unique(np.concatenate(ngram_arrays), return_counts=True)


def _encode_letters(text: str) -> np.ndarray:
    """Encode each letter as a 16-bit code unit and every other character as a space."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    code_units = np.where(
        _IS_LETTER.take(code_points, mode="clip"), code_points, _BLANK
    ).astype(np.uint64)
    for idx in np.flatnonzero(code_points > 0xFFFF):
        if text[idx].isalpha():
            # Hash letters above U+FFFF into the surrogate range, which contains no letters.
            code_units[idx] = 0xD800 + code_points[idx] % 0x800
    return code_units


def _merge_counts(partials: list[NgramCounts]) -> NgramCounts:
    ngrams, inverse = np.unique(
        np.concatenate([ngrams for ngrams, _ in partials]), return_inverse=True
    )
    counts = np.bincount(inverse, np.concatenate([counts for _, counts in partials]))
    return ngrams, counts.astype(np.int64)


def _count_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows_by_language = defaultdict(list)
        for row_idx, language in enumerate(batch.column(0).to_pylist()):
            rows_by_language[language].append(row_idx)
        for language, row_indices in rows_by_language.items():
            texts = (batch.column(1)[row_idx].as_py() for row_idx in row_indices)
            ngrams, counts = _merge_counts(
                [count_ngrams(text) for text in _concat_into_chunks(texts)]
            )
            labels = pa.repeat(pa.scalar(language, pa.string()), len(ngrams))
            yield pa.record_batch(
                {"lang": labels, "ngram": ngrams.view(np.int64), "n": counts}
            )


def _concat_into_chunks(texts: Iterable[str]) -> Iterator[str]:
    """Concatenate short texts into chunks. The space separator stops n-grams from spanning texts."""
    buffer, length = [], 0
    for text in texts:
        if buffer and length + len(text) >= _CHUNK_CHARS - 2:
            yield " ".join(buffer)
            buffer, length = [], 0
        buffer.append(text)
        length += len(text) + 1
    yield " ".join(buffer)
