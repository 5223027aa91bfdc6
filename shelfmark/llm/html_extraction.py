"""Extract the main text of web pages using boosted trees and structured decoding over the DOM.

The model scores each text node on whether it is main text, and each element on whether it contains
any. These independent predictions can conflict, so the decoder selects the highest-scoring set of
nodes in which every node's parent is also selected and every element has a selected text descendant.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import xxhash64

from shelfmark.llm.arrays import segment_ids
from shelfmark.llm.batches import apply_text_udf, text_or_empty
from shelfmark.llm.boosting import BoostedTrees, fit_trees
from shelfmark.llm.dom import Node
from shelfmark.llm.node_features import Forest, node_features


def train_extractor(examples: DataFrame, max_examples: int = 2000) -> BoostedTrees:
    """Train an extractor on up to ``max_examples`` rows of ``html`` and its main-text ``blocks``.

    Null ``blocks`` are treated as empty. Raises ``ValueError`` if there are no training pages.
    """
    training_df = examples.select(text_or_empty("html").alias("html"), "blocks")
    table = (
        training_df.orderBy(xxhash64("html", "blocks")).limit(max_examples).toArrow()
    )
    if not len(table):
        raise ValueError("An extractor needs at least one labelled page.")
    return fit_extractor(table["html"].to_pylist(), table["blocks"].to_pylist())


def fit_extractor(pages: list[str], blocks: list[list[str] | None]) -> BoostedTrees:
    """Fit the model for :func:`train_extractor` on in-memory pages and their main-text blocks."""
    forest = Forest.of(pages)
    main_blocks = [set(page_blocks or ()) - {""} for page_blocks in blocks]
    page_ids = segment_ids(forest.offsets)
    is_main = [
        node.text in main_blocks[page_id]
        for node, page_id in zip(forest.nodes, page_ids)
    ]
    return fit_trees(node_features(forest), forest.subtree_sums(np.array(is_main)) > 0)


def extract_main_text(html: Column | str, model: BoostedTrees) -> Column:
    """Extract each page's main-text blocks in document order, joined by single spaces.

    HTML entities are decoded and whitespace within a block is collapsed. Null or empty pages, and
    pages without main text, return an empty string. Malformed markup is repaired as in a browser,
    with no limit on page length or nesting depth. Children tied for the best score under an element
    are all kept. Duplicate rows produce identical text, empty input produces empty output, and other
    columns are ignored.
    """
    return apply_text_udf(lambda pages: extract_batch(pages, model), "string", html)


def extract_batch(pages: pa.Array, model: BoostedTrees) -> list[str]:
    """Extract the main text from one Arrow batch of pages. See :func:`extract_main_text`."""
    forest = Forest.of(pages.to_pylist())
    selected_ids = np.flatnonzero(decode(forest, model.log_odds(node_features(forest))))
    ids_by_page = np.split(
        selected_ids, np.searchsorted(selected_ids, forest.offsets[1:-1])
    )
    return [
        _join_node_text(forest.nodes[i] for i in node_ids) for node_ids in ids_by_page
    ]


def _join_node_text(nodes: Iterable[Node]) -> str:
    parts, separator = [], ""
    for node in nodes:
        if node.text:
            parts += separator or node.before, node.text
            separator = node.after
    return "".join(parts[1:])


def decode(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the consistent node selection that maximises the sum of log odds."""
    is_text = np.array([bool(node.text) for node in forest.nodes])
    # Compute each subtree's best score bottom-up, assuming its root is selected. An element includes
    # all children with positive scores, and its best child even if that score is negative.
    child_gains = np.zeros(len(log_odds))
    best_child_score = np.where(is_text, 0.0, -np.inf)

    def score_subtrees(node_ids: np.ndarray) -> np.ndarray:
        return (
            log_odds[node_ids]
            + child_gains[node_ids]
            + np.minimum(best_child_score[node_ids], 0)
        )

    for level in reversed(forest.levels):
        np.add.at(
            child_gains, forest.parents[level], np.maximum(score_subtrees(level), 0)
        )
        np.maximum.at(best_child_score, forest.parents[level], score_subtrees(level))

    node_ids = np.arange(len(log_odds))
    scores = score_subtrees(node_ids)
    is_best_child = (scores == best_child_score[forest.parents]) & (
        forest.parents != node_ids
    )
    return forest.along_paths((scores > 0) | is_best_child, np.logical_and)
