"""Named queries that run each operator on a full table with production parameters.

Each query takes ``(spark, data_dir)``. The directory contains the ``documents``, ``embeddings``
and ``pages`` tables as ``<name>.parquet``.
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad, octet_length

from viewledger.llm import (
    language,
    mixing,
    multi_index,
    neighbours,
    packing,
    simhash,
    style_tree,
    surrogates,
    tokens,
)

VOCABULARY = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
SOURCE_WEIGHTS = (5, 2, 1)
SURROGATE_SECRET_CONF = "spark.viewledger.surrogates.secret"

# This key is public, so its surrogates are open to dictionary attacks. Set your own for real data.
_EXAMPLE_SURROGATE_SECRET = "viewledger-example"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those over the 1,024-token context limit."""
    docs = read_table(spark, data_dir, "documents")
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    docs_with_counts = tokens.with_token_counts(
        docs, tokens.get_vocabulary_path(VOCABULARY)
    )
    over_limit = col("n_tokens") > TOKEN_LIMIT
    return docs_with_counts.select(
        "doc_id", n_bytes.alias("n_bytes"), "n_tokens", over_limit.alias("over_limit")
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language profile training."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def learn_language_profiles(docs: DataFrame) -> language.LanguageProfiles:
    """Learn language profiles from the documents that have an id and are not held out."""
    return language.learn_profiles(docs.filter(~is_held_out()))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of documents to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = coalesce(is_held_out(), lit(False)).alias("held_out")
    predictions = language.with_language(docs, learn_language_profiles(docs))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint documents by SimHash of 3-word shingles and group within Hamming distance 3."""
    groups = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def plan_standard_mix(docs: DataFrame) -> mixing.MixPlan:
    """Plan a mix of 150% of all words, cycling source weights 5, 2 and 1, in up to two epochs."""

    def assign_weights(sources: Sequence[mixing.Source]) -> mixing.Weights:
        return dict(zip(sources, cycle(SOURCE_WEIGHTS)))

    return mixing.plan_mix(docs, assign_weights, volume=1.5, max_epochs=2)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the standard mix takes from each document, with its source's target."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).usage()


def _pieces(docs: DataFrame) -> DataFrame:
    vocab_path = tokens.get_vocabulary_path(VOCABULARY)
    pieces = packing.split_into_pieces(
        docs, vocab_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Return each piece's token ``ids``, their checksum and its position in 2,048-token sequences."""
    return packing.pack_pieces(_pieces(docs), SEQUENCE_TOKENS)


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into as few training sequences as possible and return each piece's position.

    The token ids are replaced by a checksum.
    """
    pieces = _pieces(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest to each vector whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(vectors, col("vec_id") % 100 == 0, k=10)


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count at cosine similarity >= 0.9, component and ``kept`` flag."""
    return multi_index.find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), 0.9
    )


def get_surrogate_secret(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_SECRET_CONF, _EXAMPLE_SURROGATE_SECRET)


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document's text with surrogates and count the replacements."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.pseudonymise(docs, get_surrogate_secret(spark))


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template's boilerplate."""
    return style_tree.extract_main_text(read_table(spark, data_dir, "pages"))
