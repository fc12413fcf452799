"""Main-text extraction from HTML, using a minimum cut to separate content from boilerplate.

A logistic classifier scores each text block with the log-odds of being content, which sets the capacity of its edge
from the source or to the sink. Edges between blocks that are adjacent, or close in the element tree, penalise giving
them different labels. The minimum cut is the labelling with the lowest total cost, so a one-word paragraph inside an
article is kept and a sentence inside a link list is dropped.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, xxhash64

from tallyfold.functions.arrays import to_arrow, to_list_array, to_matrix
from tallyfold.llm.html_blocks import BOILERPLATE, CONTENT, Element, Page
from tallyfold.llm.min_cut import find_source_side
from tallyfold.llm.tables import sanitise_text
from tallyfold.llm.words import slice_batches
from tallyfold.session import ensure_min_partitions

# Classifier features and their prior weights, in log-odds.
PRIOR_WEIGHTS = {
    "marked_boilerplate": -14.0,
    "marked_content": 1.0,
    "constant": -2.5,
    "in_main_region": 4.0,
    "is_headline": 3.0,
    "heads_nothing": -5.0,
    "reads_like_notice": -5.0,
    "link_share": -5.0,
    "length": 1.0,
    "ends_sentence": 0.3,
}
# Penalties for giving different labels to adjacent blocks, and to consecutive blocks in the same container.
ADJACENCY_COST, PROXIMITY_COST = 0.3, 1.0
_CAPACITY_PER_COST = 100
_PRIOR_STRENGTH = 0.1
_NOTICE_PATTERN = re.compile(
    r"^(?:©|copyright [©(\d]|advertisement$|sponsored$)|\b(?:we|site) uses? cookies",
    re.IGNORECASE,
)
_SUBHEADINGS = {"h2", "h3", "h4", "h5", "h6"}
# Elements that belong to their parent's text flow.
_FLOW_TAGS = set(
    "blockquote caption dd dl dt figcaption figure h1 li ol p pre table tbody td th thead tr ul".split()
)
_FLOW_TAGS |= _SUBHEADINGS


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Extract the main text from each row of ``pages`` (``page_id``, ``url``, ``html``) without a shuffle.

    Returns one row per input row with ``page_id``, ``url``, the content ``blocks`` in document order and ``n_dropped``,
    the number of boilerplate blocks. Scripts, styles, comments and hidden elements are always excluded. Null, empty and
    all-boilerplate pages have no blocks. Ties in labelling cost resolve to boilerplate. Ids and URLs pass through
    unchanged, including nulls and duplicates.
    """
    weight_vector = np.array([weights[name] for name in PRIOR_WEIGHTS])

    def extract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "html"):
            content_blocks, dropped_counts = [], []
            for page in map(Page, batch["html"].to_pylist()):
                content_blocks.append(extract_content_blocks(page, weight_vector))
                dropped_counts.append(len(page.blocks) - len(content_blocks[-1]))
            result_columns = {
                "blocks": pa.array(content_blocks, pa.list_(pa.string())),
                "n_dropped": dropped_counts,
            }
            yield pa.record_batch(
                {"page_id": batch["page_id"], "url": batch["url"], **result_columns}
            )

    sanitised_pages = ensure_min_partitions(
        pages.select("page_id", "url", sanitise_text("html").alias("html"))
    )
    return sanitised_pages.mapInArrow(
        extract_partition,
        sanitised_pages.drop("html").schema.toDDL()
        + ", blocks array<string>, n_dropped long",
    )


def fit_weights(
    pages: DataFrame, sample_pages: int = 1_000, blocks_per_page: int = 100
) -> dict[str, float]:
    """Fit the classifier weights to a crawl to improve extraction on pages without semantic markup.

    Training labels come from pages that have such markup: blocks in articles are content, and blocks in menus or
    footers are boilerplate. Training uses at most ``sample_pages`` pages, sampled by hash, and up to
    ``blocks_per_page`` evenly spaced blocks from each. The markup labels are excluded from the features, and the
    weights are regularised towards ``PRIOR_WEIGHTS``. Returns the prior weights if there are no labelled blocks.
    """

    def extract_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for sample_key, source in zip(
                batch["draw"].to_pylist(), batch["html"].to_pylist()
            ):
                features = _PageLayout(Page(source)).features()
                labelled = features[features[:, :2].any(axis=1)]
                labelled = labelled[:: len(labelled) // blocks_per_page + 1]
                yield pa.record_batch(
                    {
                        "draw": [sample_key],
                        "blocks": to_list_array(to_arrow(labelled), [len(labelled)]),
                    }
                )

    sample_key = xxhash64("page_id", "url") / 2.0**64 + 0.5
    keyed_pages = pages.select(
        sample_key.alias("draw"), sanitise_text("html").alias("html")
    )
    page_features = keyed_pages.where(
        col("draw") <= sample_pages / max(pages.count(), 1)
    ).mapInArrow(extract_features, "draw double, blocks array<array<double>>")
    sample = (
        page_features.orderBy("draw", "blocks")
        .limit(sample_pages)
        .select(explode("blocks"))
        .toArrow()
    )
    weights = np.array(list(PRIOR_WEIGHTS.values()))
    if len(sample):
        features = to_matrix(sample[0])
        weights[2:] = _fit_logistic_regression(
            features[:, 2:], features[:, 1], weights[2:]
        )
    return dict(zip(PRIOR_WEIGHTS, weights.round(3).tolist()))


def extract_content_blocks(page: Page, weights: np.ndarray) -> list[str]:
    layout = _PageLayout(page)
    terminal_capacities = (
        np.rint(layout.features() @ weights * _CAPACITY_PER_COST).astype(int).tolist()
    )
    return [
        block.text
        for block, is_content in zip(
            page.blocks, find_source_side(terminal_capacities, layout.edges())
        )
        if is_content
    ]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Run gradient descent on mean log loss with L2 regularisation towards ``prior``. Expects features in [0, 1]."""
    weights = prior.copy()
    for _ in range(200):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        weights -= errors @ features / len(labels) + _PRIOR_STRENGTH * (weights - prior)
    return weights


class _PageLayout:
    """Structural analysis of a page's blocks: their containers, inherited markup labels and the main content region."""

    def __init__(self, page: Page):
        self._page = page
        self._prose = [
            len(block.text) * (1 - block.link_share) for block in page.blocks
        ]
        self._container = self._containers()
        self._marks = self._inherited_marks()

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per block and columns in ``PRIOR_WEIGHTS`` order."""
        blocks, labels = self._page.blocks, self._marks
        # A linked h1 is treated as the site name unless it is labelled as content.
        titles = [
            element
            for _, link_share, element in blocks
            if element.tag == "h1"
            and (labels[element] == CONTENT or not labels[element] and link_share < 0.5)
        ]
        region = self._main_region(titles)
        headline = self._headline(titles, region)
        body_text_indices = (
            index
            for index, (_, link_share, element) in enumerate(blocks)
            if element in region
            and labels[element] >= 0
            and link_share < 0.5
            and element.tag not in _SUBHEADINGS
        )
        last_text_index = max(body_text_indices, default=len(blocks))
        rows = [
            (
                labels[element] == BOILERPLATE,
                labels[element] == CONTENT,
                1,
                element in region,
                element is headline,
                index > last_text_index and element.tag in _SUBHEADINGS,
                len(text) < 200 and bool(_NOTICE_PATTERN.search(text)),
                link_share,
                min(math.log1p(len(text)) / 6, 1),
                text[-1] in ".!?。",
            )
            for index, (text, link_share, element) in enumerate(blocks)
        ]
        return np.array(rows, float).reshape(len(rows), len(PRIOR_WEIGHTS))

    def edges(self) -> Iterator[tuple[int, int, int]]:
        """Yield adjacency and proximity edges as (block index, block index, capacity).

        Proximity edges connect consecutive blocks of a container, skipping intervening blocks such as adverts.
        """
        adjacency_capacity, proximity_capacity = (
            round(cost * _CAPACITY_PER_COST)
            for cost in (ADJACENCY_COST, PROXIMITY_COST)
        )
        last_index_by_container = {}
        for index, block in enumerate(self._page.blocks):
            container = self._container[block.element]
            if index:
                yield index - 1, index, adjacency_capacity
            if container in last_index_by_container:
                yield last_index_by_container[container], index, proximity_capacity
            last_index_by_container[container] = index

    def _subtree_sums(self, block_values: list[float]) -> Counter:
        """Sum ``block_values`` over each element's subtree. The ``None`` key holds the page total."""
        sums = Counter()
        for block, value in zip(self._page.blocks, block_values):
            sums[block.element] += value
        for element in reversed(self._page.elements):
            sums[element.parent] += sums[element]
        return sums

    def _containers(self) -> dict[Element, Element]:
        """Map each element to the container whose text flow it belongs to.

        An unlabelled table cell or ``div`` with a single block is treated as a paragraph, unless the ``div`` has a
        class and a multi-block sibling container, which is typical of adverts.
        """
        elements, containers = self._page.elements, {}
        block_counts = self._subtree_sums([1] * len(self._page.blocks))
        container_parents = {
            element.parent
            for element in elements
            if block_counts[element] > 1 and element.tag not in _FLOW_TAGS
        }
        for element in elements:
            if element.tag in ("div", "td"):
                is_standalone = (
                    element.tag == "div"
                    and element.classes
                    and element.parent in container_parents
                )
                in_parent_flow = (
                    block_counts[element] <= 1
                    and not element.mark
                    and not is_standalone
                )
            else:
                in_parent_flow = element.tag in _FLOW_TAGS
            containers[element] = (
                containers[element.parent] if in_parent_flow else element
            )
        return containers

    def _inherited_marks(self) -> dict[Element, int]:
        """Propagate markup labels down the element tree.

        Boilerplate labels, including those of nested articles (replies), apply to all descendants, with two exceptions.
        An element containing the headline and most of the non-link text is a page wrapper, regardless of its class or
        id. A headline in an article's header belongs to that article.
        """
        elements = self._page.elements
        text_lengths = self._subtree_sums(self._prose)
        h1_or_main_ancestors = set()
        for element in reversed(elements):
            if element in h1_or_main_ancestors or element.tag in ("h1", "main"):
                h1_or_main_ancestors.add(element.parent)
        labels, article_elements = {None: 0}, set()
        for element in elements:
            label = element.mark
            parent_label = labels[element.parent]
            if element.tag == "article" and element.parent in article_elements:
                label = BOILERPLATE
            if element.tag == "article" or element.parent in article_elements:
                article_elements.add(element)
            if label == BOILERPLATE and element in h1_or_main_ancestors:
                is_page_wrapper = (
                    element.tag not in ("header", "aside")
                    and 2 * text_lengths[element] > text_lengths[None]
                )
                label = 0 if is_page_wrapper or self._heads_article(element) else label
            labels[element] = (
                parent_label if parent_label == BOILERPLATE else label or parent_label
            )
        return labels

    @staticmethod
    def _heads_article(element: Element) -> bool:
        return element.parent.mark == CONTENT and (
            element.tag == "header" or "header" in element.classes.lower()
        )

    def _main_region(self, titles: list[Element]) -> set[Element]:
        """Return the highest-scoring container and its descendants.

        Containers are scored by non-link text length, boosted for a content label and for proximity to a headline. The
        region expands to the whole enclosing article, if any, and includes siblings with the same tag and classes.
        """
        scores = Counter()
        for block, length in zip(self._page.blocks, self._prose):
            if self._marks[block.element] != BOILERPLATE:
                scores[self._container[block.element]] += length
        title_containers = {self._container[title] for title in titles}
        for element in scores:
            title_boost = (
                8
                if element in title_containers
                else 3 if element.parent in title_containers else 1
            )
            scores[element] *= title_boost * (
                16 if element.tag == "article" else 4 if self._marks[element] else 1
            )
        if not scores:
            return set()
        root = ancestor = max(scores, key=scores.get)
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        root = ancestor or (
            root.parent if root.tag == "section" and root.parent.parent else root
        )
        sibling_key = (root.parent, root.tag, root.classes)
        region = {root}
        include_siblings = root.tag == "section" or root.classes
        for element in self._page.elements:
            if (
                element.parent in region
                or include_siblings
                and (element.parent, element.tag, element.classes) == sibling_key
            ):
                region.add(element)
        return region

    def _headline(self, titles: list[Element], region: set[Element]) -> Element | None:
        """Return the first candidate ``h1`` in the main region, falling back to the last one before the region."""
        preceding_title, candidates = None, set(titles)
        for _, _, element in self._page.blocks:
            if element in region:
                break
            preceding_title = element if element in candidates else preceding_title
        return next((title for title in titles if title in region), preceding_title)
