"""Classifier features for each DOM node in a batch of pages."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import chain

import numpy as np

from shelfmark.llm.arrays import lengths_to_offsets, segment_ids
from shelfmark.llm.attribute_cues import parse_attribute_cues
from shelfmark.llm.dom import TEXT, Node, parse

# HTML tags grouped by their typical content.
TAG_ROLES = {
    "text": TEXT,
    "prose": "p blockquote pre figcaption dd dt",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "item": "ul ol li dl table tr td th",
    "main": "article main",
    "furniture": "nav aside header footer form menu dialog button select label",
}

_TAG_TO_ROLE = {
    tag: n for n, tags in enumerate(TAG_ROLES.values()) for tag in tags.split()
}


@dataclass(frozen=True)
class Forest:
    """The concatenated DOM nodes of multiple pages. Parents come before their children."""

    nodes: list[Node]
    offsets: np.ndarray  # Each page's root index, followed by the total node count.
    parents: np.ndarray  # A root is its own parent.
    levels: list[np.ndarray]  # Node indices at each depth below the roots.

    @classmethod
    def of(cls, pages: Iterable[str]) -> "Forest":
        trees = list(map(parse, pages))
        nodes = list(chain(*trees))
        offsets = lengths_to_offsets(list(map(len, trees)))
        local_parents = np.array([max(node.parent, 0) for node in nodes], np.int64)
        parents = local_parents + offsets[segment_ids(offsets)]
        depths = []
        for i, parent in enumerate(parents.tolist()):
            depths.append(0 if parent == i else depths[parent] + 1)
        by_depth = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )
        return cls(nodes, offsets, parents, by_depth[1:])

    def roots(self) -> np.ndarray:
        """Return the index of each node's root."""
        return self.offsets[segment_ids(self.offsets)]

    def child_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's direct children."""
        is_child = self.parents != np.arange(len(values))
        return np.bincount(self.parents, values * is_child, len(values))

    def page_maxima(self, values: np.ndarray) -> np.ndarray:
        """Return a mask of the values that are positive and equal to their page's maximum."""
        page_max = np.maximum.reduceat(values, self.offsets[:-1])[
            segment_ids(self.offsets)
        ]
        return (values == page_max) & (values > 0)

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        sums = values.astype(float)
        for level in reversed(self.levels):
            np.add.at(sums, self.parents[level], sums[level])
        return sums

    def along_paths(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Accumulate ``values`` with ``combine`` along the path from the root to each node."""
        values = values.copy()
        for level in self.levels:
            values[level] = combine(values[level], values[self.parents[level]])
        return values


def node_features(forest: Forest) -> np.ndarray:
    """Return a feature row per node: subtree density, tag and attribute cues, depth, siblings."""
    nodes = forest.nodes
    parent = forest.parents
    root = forest.roots()
    node_idx = np.arange(len(nodes))
    role_ids = np.array([_TAG_TO_ROLE.get(node.tag, -1) for node in nodes])
    has_role = {name: role_ids == n for n, name in enumerate(TAG_ROLES)}
    cues_by_attrs = {
        attrs: parse_attribute_cues(attrs)
        for attrs in {node.attributes for node in nodes}
    }
    content_cue, boilerplate_cue, topic_cue, ad_cue, hidden_cue = np.array(
        [cues_by_attrs[n.attributes] for n in nodes]
    ).T

    # An id like "side-effects" doesn't imply boilerplate within an article. The classifier decides.
    is_article, is_section = np.array(
        [(n.tag == "article", n.tag == "section") for n in nodes]
    ).T
    has_title, has_heading = (
        forest.child_sums(has_role[name]) > 0 for name in ("title", "heading")
    )
    in_article = (
        forest.along_paths(is_article | has_title, np.logical_or)[parent] | is_article
    )
    is_structural = (
        is_article
        | is_section
        | has_heading
        | has_role["heading"]
        | has_role["prose"]
        | has_role["item"]
    )
    boilerplate_cue = boilerplate_cue | topic_cue & ~(in_article & is_structural)
    topic_cue = topic_cue & in_article & is_structural

    node_stats = np.array([(len(node.text), node.link_chars, 1) for node in nodes])
    is_landmark = has_role["main"] | content_cue & ~boilerplate_cue
    subtree_stats = forest.subtree_sums(
        np.c_[node_stats, has_role["title"], is_landmark]
    )
    chars, link_chars, subtree_size, n_titles, n_landmarks = subtree_stats.T
    page_share = chars / (chars[root] + 1)
    link_density = link_chars / (chars + 1)

    # A form or a class like "has-sidebar" doesn't imply boilerplate when it wraps the whole page.
    is_wrapper = ((n_titles > 0) | (page_share > 0.97)) & (n_landmarks > is_landmark)
    is_boilerplate = (has_role["furniture"] | boilerplate_cue) & ~is_wrapper
    flags = np.c_[
        np.ones(len(nodes)), has_role["main"], is_landmark, is_boilerplate, hidden_cue
    ]
    depth, in_main, in_landmark, in_boilerplate, in_hidden = forest.along_paths(
        flags, np.add
    ).T
    is_clean = in_boilerplate + in_hidden == 0
    node_clean_chars = (node_stats[:, 0] - node_stats[:, 1]) * is_clean
    clean_chars, clean_landmarks = forest.subtree_sums(
        np.c_[node_clean_chars, is_landmark & is_clean]
    ).T
    clean_share = clean_chars / (clean_chars[root] + 1)

    # A text node takes features from its enclosing element and that element's siblings. Blocks
    # inside an article's sections are attributed to the article itself.
    n_children = forest.child_sums(np.ones(len(nodes)))
    block = np.where(
        has_role["text"] & ((n_children == 1) | has_role["prose"])[parent],
        parent,
        node_idx,
    )
    is_subsection = (
        in_article
        & (is_section | has_heading | topic_cue)
        & ~has_title
        & ~is_article
        & is_clean
    )
    container = np.where(is_subsection, parent, node_idx)[parent[block]]
    # Two main-content candidates: the element whose own blocks have the most text, and the one with
    # the most text among those that have a title as a direct child.
    candidates = forest.page_maxima(
        np.c_[
            np.bincount(container, node_clean_chars, len(nodes)),
            clean_chars * (forest.child_sums(has_role["title"]) > 0),
        ]
    )
    candidate_depths = forest.along_paths(candidates * depth[:, None], np.maximum)
    return np.column_stack(
        [
            *(
                has_role["text"],
                chars,
                chars / subtree_size,
                link_density,
                page_share,
                clean_share,
            ),
            *(has_role[name][block] for name in TAG_ROLES if name != "text"),
            *(
                content_cue[block],
                boilerplate_cue[block],
                n_titles,
                clean_landmarks,
                clean_landmarks[root],
            ),
            *(depth, in_main, in_landmark, in_boilerplate, in_hidden),
            forest.along_paths(
                np.c_[is_subsection, topic_cue, topic_cue * link_density, ad_cue],
                np.maximum,
            ),
            *(
                n_children[container],
                (forest.child_sums(has_role["prose"]) / n_children.clip(1))[container],
            ),
            *(
                chars[block] / (chars[container] + 1),
                link_density[container],
                clean_share[container],
            ),
            *(
                n_titles[container],
                n_titles[parent[container]],
                (node_idx - root) / subtree_size[root],
            ),
            np.where(candidate_depths > 0, depth[block, None] - candidate_depths, -1),
            forest.subtree_sums(candidates),
            forest.subtree_sums(candidates * clean_share[:, None])[root],
        ]
    ).astype(np.float32)
