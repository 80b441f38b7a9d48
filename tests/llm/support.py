"""Synthetic test corpora and simple reference implementations for checking the operators."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fraglens.workspace import create_literal_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMN_NAMES = "row group id root lines blocks document key count place score weight _stretch a.b".split()


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(rng: random.Random, n_sentences: int) -> str:
    sentences = [
        " ".join(random_words(rng, rng.randint(4, 14))).capitalize() + "."
        for _ in range(n_sentences)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id bigint, text string")


def create_embeddings_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_literal_df(
        spark, rows, "vec_id bigint, embedding array<float>, label int"
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"own {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    table = df.toArrow()
    for name in CONFLICTING_COLUMN_NAMES:
        assert set(table[name].to_pylist()) == {f"own {name}"}


def find_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parent = {node: node for node in ids}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in parent}


def get_executed_plan(df: DataFrame) -> str:
    """Execute `df` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
