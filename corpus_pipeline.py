"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, whatever their names, and empty input yields empty output.
When run as a script, it takes the data directory and the output directory as arguments.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from viewledger.llm import language, queries, simhash, surrogates
from viewledger.llm.storage import materialise


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text matches a language profile learned from the labels in ``docs``.

    Null texts, texts with no letters and texts in an unknown script are dropped. If no text is
    labelled, no language can be identified and the result is empty.
    """
    return language.filter_by_language(docs, language.learn_profiles(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null ids sort last, identical rows are deduplicated, and texts with no words form one cluster.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogates. All rows are kept, and texts without PII are unchanged."""
    return _refresh_char_counts(
        surrogates.pseudonymise(docs, queries.get_surrogate_secret(spark), count=None)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target share, emitting a document once per epoch that samples it.

    If a block ends mid-document, the row contains only the sampled words. Documents with no words
    are dropped.
    """
    return _refresh_char_counts(queries.plan_standard_mix(docs).taken_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split all rows, including duplicates, into pieces and pack them into 2,048-token sequences.

    Each piece keeps its token ``ids``, which ``packing.assemble_sequences`` concatenates into one
    row per sequence. A null or empty text is encoded as just the end-of-document token.
    """
    return queries.pack_documents(docs)


PIPELINE_STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_surrogates", replace_personal_data),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from ``text`` if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", coalesce(length("text").cast("long"), "n_chars"))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    spark_conf = {"spark.app.name": "viewledger corpus", "spark.ui.enabled": "false"}
    spark = SparkSession.builder.config(map=spark_conf).getOrCreate()
    run(spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
