"""Extract the main text of web pages with a conditional random field (CRF) over their DOM trees.

Each node is classified as main content or boilerplate. Parent-child potentials learned from labelled pages
make these labels depend on context: a short line inside the article is kept, while a long paragraph in the
comments section is dropped.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, octet_length, xxhash64

from wavefold.llm.arrays import lengths_to_offsets
from wavefold.llm.batches import map_slices
from wavefold.llm.columns import sanitize_text
from wavefold.llm.html_features import extract_features
from wavefold.llm.html_tree import Forest, normalize_whitespace
from wavefold.llm.tree_crf import TreeCrf


def train_extractor(labelled_pages: DataFrame, max_pages: int = 2_000) -> TreeCrf:
    """Fit the model on pages with ``html`` and ``main_text`` columns, where ``main_text`` has one block per line.

    At most ``max_pages`` pages are sampled, deterministically by content hash. Rows with a null in either column
    are dropped, and ``ValueError`` is raised if no rows remain.
    """
    pages = labelled_pages.select("html", "main_text").dropna()
    if pages.count() > max_pages:
        pages = pages.orderBy(xxhash64("html", "main_text")).limit(max_pages)
    sample = sorted(pages.collect())
    if not sample:
        raise ValueError("There is no labelled page to learn from.")

    forest = Forest.parse([page.html for page in sample])
    is_content = []
    for page, root in zip(sample, forest.roots, strict=True):
        content_blocks = {
            normalize_whitespace(line) for line in page.main_text.split("\n")
        } - {""}
        is_content += [
            node.text in content_blocks
            for node in forest.nodes[root : forest.nodes[root].end]
        ]
    content_prefix_sums = lengths_to_offsets(np.array(is_content))
    subtree_has_content = (
        content_prefix_sums[[node.end for node in forest.nodes]]
        > content_prefix_sums[:-1]
    )
    return TreeCrf.fit(extract_features(forest), subtree_has_content.astype(np.int64))


def extract_main_text(pages: DataFrame, model: TreeCrf) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_chars`` and ``confidence`` for each row, using its full ``html``.

    The text contains the blocks with a content probability above 0.5, one per line, with character
    references decoded and whitespace collapsed. ``confidence`` is the minimum probability of the predicted
    label across the page's text blocks.

    Null or empty HTML yields empty text, and null ids and URLs are preserved. Pages are scored independently, so
    duplicate rows get identical results. Other columns are dropped, and empty input yields empty output.
    """

    def extract_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["page_id"],
            batch["url"],
            *predict_main_texts(batch["html"].to_pylist(), model),
        ]

    input_df = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), sanitize_text("html")
    )
    schema = "page_id long, url string, text string, confidence double"
    extracted = map_slices(input_df, extract_batch, schema, octet_length("html"))
    return extracted.select(
        "page_id",
        "url",
        "text",
        length("text").cast("long").alias("n_chars"),
        "confidence",
    )


def predict_main_texts(
    pages: list[str], model: TreeCrf
) -> tuple[list[str], np.ndarray]:
    """Return the predicted main text and confidence score for each page."""
    forest = Forest.parse(pages)
    marginals = model.marginals(extract_features(forest))
    is_text = np.array([bool(node.text) for node in forest.nodes])
    content_idx = np.flatnonzero(is_text & (marginals > 0.5))
    blocks = [forest.nodes[i].text for i in content_idx]
    page_offsets = np.searchsorted(content_idx, [*forest.roots, len(forest.nodes)])
    node_confidence = np.where(is_text, np.maximum(marginals, 1 - marginals), 1).clip(
        0, 1
    )
    texts = ["\n".join(blocks[start:stop]) for start, stop in pairwise(page_offsets)]
    return texts, np.minimum.reduceat(node_confidence, forest.roots)
