"""Small DataFrames and helpers for the corpus tests. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.plan_shapes import get_formatted_plan
from viewledger.sources.frames import create_small_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    """_cell block bucket cell count digest found hash identity key kind layout node
    number offset position rank root row score size value words a.b""".split()
)

_SYLLABLES = {
    "aa": "ka ri mo ta ne su yo ki".split(),
    "bb": "sch ung ber ein keit lich zu pf".split(),
    "cc": "при ло ва ст ник ой да же".split(),
}


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CLASHING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows and append ``CLASHING_COLUMNS``."""
    padded = [(*row, None, None)[:4] for row in rows]
    return with_clashing_columns(
        create_small_df(spark, padded, DOCUMENTS_SCHEMA).coalesce(2)
    )


def make_vectors_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    df = create_small_df(spark, rows, "vec_id bigint, embedding array<float>")
    return with_clashing_columns(df.coalesce(2))


def count_full_row_shuffles(df: DataFrame) -> int:
    return len(re.findall(r"\) Exchange\nInput .*\brow#", get_formatted_plan(df)))


def reference_component_labels(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node in its connected component, using union-find."""
    parent = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for left, right in edges:
        low, high = sorted((find_root(left), find_root(right)))
        parent[high] = low
    return [find_root(node) for node in range(num_nodes)]
