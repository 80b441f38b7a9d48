"""Main text extraction from web pages, using a decision tree to separate article blocks from boilerplate.

Each block is classified by its word count and link density, those of the adjacent blocks, and its location in the
page. Spark ML fits the tree on a small table of labelled pages. The tree is then compiled into a single CASE
expression over each page's array of blocks, so extraction needs no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from functools import partial
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    col,
    get,
    inline,
    lit,
    split,
    struct,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_type

from fraglens.llm.arrays import RaggedArray
from fraglens.llm.html_blocks import Block, page_blocks
from fraglens.llm.texts import map_texts, decode_texts
from fraglens.workspace import create_literal_df, materialize, run_concurrently, staging

MAX_DEPTH = 8
# Prefix that marks each article block in the bundled labelled pages.
ARTICLE_MARKER = "¶"

_BLOCK_FEATURES = Block._fields[1:]
_MARKUP_HINT_INDEX = _BLOCK_FEATURES.index("markup_hint")
_NEIGHBOUR_FEATURES = ("n_words", "link_density")
_ARROW_TYPES = {
    str: pa.string(),
    int: pa.int64(),
    float: pa.float64(),
    bool: pa.bool_(),
}
_BLOCKS_ARROW_TYPE = pa.list_(
    pa.struct(
        {name: _ARROW_TYPES[py_type] for name, py_type in Block.__annotations__.items()}
    )
)


class Split(NamedTuple):
    """An internal node of the block classifier. Leaves are bools: true if the block belongs to the article."""

    feature: int
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def bundled_labelled_pages(spark: SparkSession) -> DataFrame:
    """Load hand-written training pages covering common layouts, each with its `html` and main `text`."""
    files = sorted(
        resources.files(__package__).joinpath("labelled_pages").iterdir(),
        key=lambda file: file.name,
    )
    rows = []
    for labelled_html in (file.read_text(encoding="utf-8") for file in files):
        article_lines = [
            block.text[1:]
            for block in page_blocks(labelled_html)
            if block.text.startswith(ARTICLE_MARKER)
        ]
        rows.append(
            (labelled_html.replace(ARTICLE_MARKER, ""), "\n".join(article_lines))
        )
    return create_literal_df(spark, rows, "html string, text string").coalesce(1)


@staging()
def fit_block_classifier(
    labelled_pages: DataFrame, max_depth: int = MAX_DEPTH
) -> Split | bool:
    """Fit a classifier on pages with `html` and main `text`. A block is a positive example if it is a line of `text`.

    The tree splits on the markup hint first, so rules learned from pages without content markup can't drop short
    blocks from a marked-up article. A branch with no training examples keeps its blocks unless the hint is negative.
    """

    def build_example(block: Column, index: Column) -> Column:
        label = coalesce(
            array_contains(split("text", "\n"), block["text"]), lit(False)
        ).cast("double")
        return struct(
            array(*_build_block_features(col("blocks"), index)).alias("values"),
            label.alias("label"),
        )

    pages = labelled_pages.select("text", _extract_blocks("html").alias("blocks"))
    examples = materialize(pages.select(inline(transform("blocks", build_example))))
    fit_tasks = (
        partial(_fit_subtree, examples, hint, max_depth) for hint in (-1, 0, 1)
    )
    negative_tree, neutral_tree, positive_tree = run_concurrently(
        examples.sparkSession, *fit_tasks
    )
    return Split(
        _MARKUP_HINT_INDEX,
        -0.5,
        negative_tree,
        Split(_MARKUP_HINT_INDEX, 0.5, neutral_tree, positive_tree),
    )


def _fit_subtree(table: DataFrame, hint: int, max_depth: int) -> Split | bool:
    """Fit the subtree for blocks with the given markup hint."""
    examples = table.where(col("values")[_MARKUP_HINT_INDEX] == hint)
    labels = examples.select("label").distinct().collect()
    if len(labels) < 2:
        return bool(labels[0].label) if labels else hint >= 0
    label = col("label").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    estimator = DecisionTreeClassifier(maxDepth=max_depth, impurity="entropy", seed=0)
    model = estimator.fit(
        examples.select(array_to_vector("values").alias("features"), label)
    )
    return _parse_tree(iter(model.toDebugString.splitlines()[1:]))


def _parse_tree(lines: Iterator[str]) -> Split | bool:
    """Parse a tree from its debug string, since PySpark exposes the nodes only as text.

    Each split consists of a condition, the left subtree, an "Else" line and the right subtree.
    """
    line = next(lines)
    if (match := re.search(r"feature (\d+) <= (\S+)\)", line)) is None:
        return line.endswith("1.0")
    left_subtree, _ = _parse_tree(lines), next(lines)
    return Split(int(match[1]), float(match[2]), left_subtree, _parse_tree(lines))


def extract_main_text(pages: DataFrame, classifier: Split | bool) -> DataFrame:
    """Add or replace `text` with the article blocks of each full `html` page, one per line in document order.

    Character references are decoded and whitespace within a block is collapsed to one space. A `<br>` tag ends a
    block. The text is empty if the page is null, empty or has no article. Malformed markup is parsed on a best-effort
    basis. Pages are processed independently, so duplicates get the same result and empty input produces empty output.
    Other columns pass through.
    """
    blocks = col("blocks")
    article_blocks = F.filter(
        blocks,
        lambda _, index: _tree_to_column(
            classifier, _build_block_features(blocks, index)
        ),
    )
    row = col("row").withField("text", array_join(article_blocks["text"], "\n"))
    parsed_pages = pages.select(
        struct("*").alias("row"), _extract_blocks("html").alias("blocks")
    )
    return parsed_pages.select(row.alias("row")).select("row.*")


def _extract_blocks(html_column: str) -> Column:
    return map_texts(
        html_column, _parse_pages, from_arrow_type(_BLOCKS_ARROW_TYPE).simpleString()
    )


def _parse_pages(pages: RaggedArray) -> pa.Array:
    return pa.array(
        map(page_blocks, decode_texts(pages)), _BLOCKS_ARROW_TYPE, size=len(pages)
    )


def _build_block_features(blocks: Column, index: Column) -> list[Column]:
    """Build the feature columns for the block at `index`. Neighbour features are zero past either end of the page."""
    own_features = [blocks[index][name] for name in _BLOCK_FEATURES]
    neighbour_features = [
        zeroifnull(get(blocks, index + offset)[name])
        for offset in (-1, 1)
        for name in _NEIGHBOUR_FEATURES
    ]
    return [feature.cast("double") for feature in (*own_features, *neighbour_features)]


def _tree_to_column(node: Split | bool, features: Sequence[Column]) -> Column:
    if isinstance(node, bool):
        return lit(node)
    goes_left = features[node.feature] <= node.threshold
    return when(goes_left, _tree_to_column(node.at_most, features)).otherwise(
        _tree_to_column(node.above, features)
    )
