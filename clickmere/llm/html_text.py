"""Extract the main text of web pages by block classification (Kohlschütter et al., 2010).

Each page is split into flat text blocks. A decision tree classifies each block using the word
count and link density of the block and its neighbours, and the type of its enclosing element.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    arrow_udf,
    coalesce,
    col,
    exists,
    explode,
    get,
    length,
    lit,
    posexplode,
    split,
    struct,
    xxhash64,
)

from clickmere.errors import NoTrainingData
from clickmere.llm.batches import arrow_schema, iter_slices, text_or_empty
from clickmere.llm.decision_tree import Split, fit_tree, predict_with_tree
from clickmere.llm.html_blocks import BLOCK_FIELDS, text_blocks
from clickmere.llm.html_examples import generate_example_pages

FLAG_FEATURES = ("in_furniture", "in_article", "in_core", "is_prose", "is_heading")
NEIGHBOUR_OFFSETS = {"": 0, "previous_": -1, "next_": 1}


def fit_block_tree(
    labelled_df: DataFrame,
    max_blocks: int = 100_000,
    max_depth: int = 7,
    min_leaf: int = 8,
) -> Split | bool:
    """Train a block classifier on pages with ``html`` and ``main_text`` (one block per line).

    Samples at most ``max_blocks`` blocks by hash. Unlabelled pages are ignored. Raises
    ``NoTrainingData`` if no blocks remain.
    """
    pages = _with_blocks(labelled_df.select("html", "main_text").dropna())
    blocks = pages.select("*", posexplode("blocks").alias("place", "block"))
    features = _block_features(col("block"), col("place"))
    is_main = array_contains(split("main_text", "\n"), col("block.text"))
    sample_hash = xxhash64("block", "place")
    examples = blocks.withColumns({"lot": sample_hash, "is_main": is_main, **features})
    examples = examples.select("lot", "is_main", *features)
    table = examples.orderBy(*examples.columns).limit(max_blocks).toArrow()
    if not table.num_rows:
        raise NoTrainingData("No labelled page has any text.")
    columns = {name: table[name].to_numpy() for name in features}
    return fit_tree(columns, table["is_main"].to_numpy(), max_depth, min_leaf)


def default_block_tree(spark: SparkSession) -> Split | bool:
    """Train a block classifier on the built-in pages from ``generate_example_pages``."""
    html, main_text = zip(*generate_example_pages())
    return fit_block_tree(
        spark.createDataFrame(pa.table({"html": html, "main_text": main_text}))
    )


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Add ``text`` and ``n_chars`` columns from each row's full ``html``, without a shuffle.

    The text contains the blocks classified as main content, one per line in page order. Character
    references are decoded, and whitespace within a block, including a single ``<br>``, collapses
    to one space. Scripts, styles, comments and hidden elements are skipped. Null pages and pages
    without main text produce an empty string. Duplicate rows get identical results, and existing
    columns with the same names are overwritten.
    """
    rows = _with_blocks(
        pages.drop("text", "n_chars").select("html", struct("*").alias("row"))
    )
    main_blocks = F.filter(
        "blocks",
        lambda block, index: predict_with_tree(tree, _block_features(block, index)),
    )
    texts = rows.select("row", array_join(main_blocks["text"], "\n").alias("text"))
    return texts.select("row.*", "text", length("text").cast("long").alias("n_chars"))


def _with_blocks(pages: DataFrame) -> DataFrame:
    blocks_type = pa.list_(pa.struct(arrow_schema(BLOCK_FIELDS)))

    @arrow_udf(f"array<struct<{BLOCK_FIELDS}>>")
    def parse_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for html in batches:
            for rows in iter_slices(html):
                yield pa.array(map(text_blocks, html[rows].to_pylist()), blocks_type)

    has_article = exists(
        "blocks", lambda block: block["in_article"] & ~block["in_furniture"]
    )
    # Wrap each expression in explode(array(...)) so it is evaluated once per page, not per use.
    pages = pages.withColumn(
        "blocks", explode(array(parse_blocks(text_or_empty("html"))))
    )
    return pages.withColumn("has_article", explode(array(has_article)))


def _block_features(block: Column, index: Column) -> dict[str, Column]:
    """Build the feature columns for a block. Out-of-range neighbours are treated as empty."""
    features = {flag: block[flag].cast("int") for flag in FLAG_FEATURES}
    features["page_has_article"] = col("has_article").cast("int")
    for prefix, offset in NEIGHBOUR_OFFSETS.items():
        neighbour = get("blocks", index + offset)
        for metric in ("words", "link_density"):
            features[prefix + metric] = coalesce(neighbour[metric], lit(0))
    return features
