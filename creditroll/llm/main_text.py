"""Web page main text extraction using shallow features (based on Kohlschütter et al., 2010).

A page is flattened into text blocks. A decision tree then classifies each block as content or
boilerplate from its word count and link density, those of its two neighbours, and any markup hints.
The tree is evaluated as a per-row SQL expression, so no shuffle is needed.
"""

import csv
from importlib.resources import files

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditroll.llm.expressions import let
from creditroll.llm.html_blocks import ARTICLE, FURNITURE, UNMARKED, extract_text_blocks
from creditroll.llm.tables import read_pages, unique_column_name
from creditroll.llm.trees import Tree, fit_tree

MAX_TRAINING_BLOCKS = 100_000
TREE_DEPTH = 5

_SHALLOW_FEATURES = ("words", "link_density")
_NEIGHBOUR_OFFSETS = {"own": 0, "previous": -1, "next": 1}
_MARKUP_FEATURES = ("in_article", "in_furniture", "page_marks_article")
FEATURES = (
    *_MARKUP_FEATURES,
    "is_heading",
    *(
        f"{neighbour}_{feature}"
        for neighbour in _NEIGHBOUR_OFFSETS
        for feature in _SHALLOW_FEATURES
    ),
)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page using a tree fitted on the bundled labelled blocks."""
    tree = fit_block_tree(create_labelled_blocks(spark))
    extracted = extract_main_text(read_pages(spark, data_dir), tree)
    return extracted.select("page_id", "url", "text", "n_chars")


def extract_main_text(pages: DataFrame, tree: Tree) -> DataFrame:
    """Add or replace `text` (the content blocks of the full `html`, one per line) and `n_chars`.

    The text is empty for a null page or one without content. There is one output row per input row,
    including duplicates, and other columns pass through. A block scoring exactly 0.5 is kept.
    """
    blocks_col = unique_column_name(pages, "blocks")
    is_content = tree.sql([f"block.{feature}" for feature in FEATURES]) + " >= 0.5"
    content_blocks = F.expr(f"filter({blocks_col}, block -> {is_content})")
    return (
        pages.withColumn(blocks_col, extract_text_blocks("html"))
        .withColumn(blocks_col, _extract_block_features(F.col(blocks_col), "text"))
        .withColumn("text", F.array_join(content_blocks["text"], "\n"))
        .withColumn("n_chars", F.length("text").cast("bigint"))
        .drop(blocks_col)
    )


def create_labelled_blocks(spark: SparkSession) -> DataFrame:
    """Load a small hand-made training set of typical page layouts' blocks for `fit_block_tree`."""
    csv_text = (
        files(__package__).joinpath("labelled_blocks.csv").read_text(encoding="utf-8")
    )
    header, *rows = csv.reader(csv_text.splitlines())
    numbered_rows = [(block_no, *row) for block_no, row in enumerate(rows)]
    return spark.createDataFrame(numbered_rows, ["block_no", *header]).selectExpr(
        "page",
        "block_no",
        "bigint(words)",
        "double(link_density)",
        "boolean(is_heading)",
        "region",
        "boolean(is_content)",
    )


def fit_block_tree(
    labelled_blocks: DataFrame, max_blocks: int = MAX_TRAINING_BLOCKS
) -> Tree:
    """Fit the tree on at most `max_blocks` rows with the schema of `create_labelled_blocks`.

    The tree splits on markup hints first, then on shallow features within each branch. Many sites
    have no semantic markup, so the data is augmented with a copy of each page without its hints.
    """

    def collect_page_blocks(region: Column) -> Column:
        block = F.struct(
            "block_no",
            *_SHALLOW_FEATURES,
            "is_heading",
            region.alias("region"),
            "is_content",
        )
        return F.sort_array(F.collect_list(block))

    page_variants = F.array(
        collect_page_blocks(F.col("region")), collect_page_blocks(F.lit(UNMARKED))
    )
    pages = labelled_blocks.dropna().groupBy("page").agg(page_variants.alias("views"))
    examples = (
        pages.select(F.explode("views").alias("blocks"))
        .select(F.inline(_extract_block_features(F.col("blocks"), "is_content")))
        .orderBy(F.xxhash64(*FEATURES), "is_content")
    )
    samples = np.array(examples.take(max_blocks), float)
    if not len(samples):
        raise ValueError("There are no labelled blocks to learn from")
    return fit_tree(
        samples[:, 1:],
        samples[:, 0],
        TREE_DEPTH,
        3,
        flags_first=range(len(_MARKUP_FEATURES)),
    )


def _extract_block_features(blocks: Column, passthrough_field: str) -> Column:
    """Return each block's `passthrough_field` and `FEATURES`, using 0 for missing neighbours."""

    def build_features(
        block: Column, index: Column, page_marks_article: Column
    ) -> Column:
        hints = [block.region == ARTICLE, block.region == FURNITURE, page_marks_article]
        shallow_features = [
            F.coalesce(F.get(blocks, index + offset)[feature], F.lit(0))
            for offset in _NEIGHBOUR_OFFSETS.values()
            for feature in _SHALLOW_FEATURES
        ]
        values = zip(
            [*hints, block.is_heading, *shallow_features], FEATURES, strict=True
        )
        features = (value.cast("double").alias(name) for value, name in values)
        return F.struct(block[passthrough_field].alias(passthrough_field), *features)

    return let(
        F.array_contains(blocks.region, ARTICLE),
        lambda has_article: F.transform(
            blocks, lambda block, index: build_features(block, index, has_article)
        ),
    )
