"""Extract the main text of web pages with a linear-chain CRF over their leaf blocks.

Sequence labeling takes neighboring blocks into account, so a short line between two paragraphs can
be kept and a long one in the comments section dropped. Parsing and decoding run within each input
partition, without a shuffle.
"""

from difflib import SequenceMatcher
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.batches import batch_udf, struct_array
from cohortkit.llm.corpus import text_or_empty
from cohortkit.llm.crf import ChainFeatures, LinearChainCRF, fit_crf
from cohortkit.llm.html_blocks import Block, extract_block_features, leaf_blocks

_EXAMPLE_SCHEMA = "features array<array<string>>, links array<int>, labels array<int>"
_PAGES_PER_TASK = 250


def _build_chain_features(blocks: list[Block]) -> ChainFeatures:
    """Return each block's features and a flag for whether the previous block is its sibling."""
    containers = [block.container for block in blocks]
    links = [
        int(current is previous)
        for current, previous in zip(containers, [None, *containers])
    ]
    return ChainFeatures(extract_block_features(blocks), links)


def _label_blocks(blocks: list[Block], main_text: str) -> list[int]:
    """Align blocks with the lines of ``main_text``, labeling matches 1 and all others 0."""
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    matcher = SequenceMatcher(
        None, [block.text for block in blocks], lines, autojunk=False
    )
    labels = [0] * len(blocks)
    for start, _, length in matcher.get_matching_blocks():
        labels[start : start + length] = [1] * length
    return labels


def _build_training_examples(pages: pa.StructArray) -> pa.StructArray:
    blocks = list(map(leaf_blocks, pages.field("html").to_pylist()))
    chains = list(map(_build_chain_features, blocks))
    labels = list(map(_label_blocks, blocks, pages.field("main_text").to_pylist()))
    return struct_array(
        features=pa.array(
            [chain.features for chain in chains], pa.list_(pa.list_(pa.string()))
        ),
        links=pa.array([chain.links for chain in chains], pa.list_(pa.int32())),
        labels=pa.array(labels, pa.list_(pa.int32())),
    )


def train_extractor(labeled_df: DataFrame, max_pages: int = 2000) -> LinearChainCRF:
    """Train a CRF on rows of ``html`` and ``main_text``, which has one line per block to keep.

    Up to ``max_pages`` pages are sampled by hash and parsed on the executors. Only their features
    and labels are collected to the driver for fitting. Nulls are treated as empty strings, and
    training data that contains no blocks is rejected.
    """
    page = F.struct(
        *(text_or_empty(name).alias(name) for name in ("html", "main_text"))
    )
    examples = (
        labeled_df.select(page.alias("page"), F.xxhash64(page).alias("draw"))
        .orderBy("draw")
        .limit(max_pages)
        .repartition(1 + max_pages // _PAGES_PER_TASK)
        .select(
            "draw",
            batch_udf(_build_training_examples, _EXAMPLE_SCHEMA)("page").alias(
                "example"
            ),
        )
        .toArrow()
        .sort_by("draw")["example"]
        .to_pylist()
    )
    chains = [
        ChainFeatures(example["features"], example["links"]) for example in examples
    ]
    return fit_crf(chains, [example["labels"] for example in examples])


def _extract_text_batch(model: LinearChainCRF, pages: pa.Array) -> pa.Array:
    def extract_page_text(html: str) -> str:
        blocks = leaf_blocks(html)
        labels = model.decode(_build_chain_features(blocks))
        return "\n".join(
            block.text for block, is_main in zip(blocks, labels) if is_main
        )

    return pa.array(map(extract_page_text, pages.to_pylist()), pa.string())


def extract_main_text(pages: DataFrame, model: LinearChainCRF) -> DataFrame:
    """Replace ``html`` with the extracted main ``text``, overwriting any existing ``text`` column.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Null, empty and boilerplate-only pages yield an empty string. Malformed HTML is
    parsed on a best-effort basis. Each row is processed independently and without truncation.
    """
    main_text = batch_udf(partial(_extract_text_batch, model), "string")(
        text_or_empty("html")
    )
    return pages.withColumn("text", main_text).drop("html")
