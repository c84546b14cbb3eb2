"""Extract the main text of web pages by labelling their blocks with a minimum cut.

A block's log-odds of being content sets its edge capacity to the source or, if negative, to the sink.
Consecutive blocks and DOM siblings are connected by pairwise edges. The minimum cut minimizes
disagreement with the classifier and between connected blocks, so an ambiguous block takes the label of
its neighbours.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, xxhash64

from caseloom.llm.corpus import bounded_sample, configure_small_batches
from caseloom.llm.html_blocks import (
    ARTICLE,
    HEADING_TAGS,
    UNMARKED,
    TextBlock,
    parse_blocks,
)
from caseloom.llm.min_cut import find_min_cut_source_side

# Prior logistic regression weights: bias, log length, link density, ends a sentence, is in a prose tag.
PRIOR_WEIGHTS = (-5.5, 1.1, -4.0, 0.7, 1.5)
PRIOR_STRENGTH = 0.5
PROSE_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}

# Values are log-odds. Explicit markup signals outweigh the classifier's text features.
MAX_SHAPE_ODDS = 3.0
LINK_ODDS = -3.0
IN_ARTICLE_ODDS = 5.0
BESIDE_ARTICLE_ODDS = -4.0
IN_BOILERPLATE_ODDS = -12.0
ADJACENT_TIE = 0.3
COUSIN_TIE = 0.2
SIBLING_TIE = 0.6
CAPACITY_PER_ODDS = 1000


def fit_block_classifier(
    pages_df: DataFrame, max_pages: int = 1000, max_blocks: int = 50_000
) -> tuple[float, ...]:
    """Fit logistic regression weights that separate content from boilerplate using only block features.

    Training uses blocks whose markup identifies their region, sampling at most ``max_blocks`` from at
    most ``max_pages`` pages. The weights are regularized towards ``PRIOR_WEIGHTS``, which are returned
    unchanged if the sample is missing either class, for example when the input is empty.
    """
    sample_df = bounded_sample(
        pages_df.select("page_id", "html").filter(col("html").isNotNull()), max_pages
    )
    examples_df = sample_df.mapInArrow(
        _extract_labelled_blocks,
        "features array<double>, is_content boolean, ticket long",
    )
    table = examples_df.orderBy(xxhash64("ticket")).limit(max_blocks).toArrow()
    labels = table["is_content"].to_numpy()
    if labels.all() or not labels.any():
        return PRIOR_WEIGHTS
    features = np.array(table["features"].to_pylist())
    sample_weights = np.where(labels, 1 / labels.sum(), 1 / (~labels).sum())
    weights = np.array(PRIOR_WEIGHTS)
    # Using an upper bound on the Hessian guarantees that every step decreases the loss.
    hessian_bound = (
        features.T * sample_weights
    ) @ features / 4 + PRIOR_STRENGTH * np.eye(len(weights))
    for _ in range(50):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        gradient = features.T @ (sample_weights * errors) + PRIOR_STRENGTH * (
            weights - PRIOR_WEIGHTS
        )
        weights -= np.linalg.solve(hessian_bound, gradient)
    return tuple(weights.round(4).tolist())


def extract_main_text(
    pages_df: DataFrame, weights: Sequence[float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` (all content blocks in ``html``, space-separated) for each page.

    Null, empty or content-free pages produce an empty string. Unclosed and misplaced tags are tolerated
    at any depth. Ties between labellings are broken in favour of less content. IDs and URLs are passed
    through, so they may be null or duplicated. Empty input returns an empty result.
    """

    @arrow_udf("string")
    def extract_text_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(page.as_py() or "", weights) for page in html),
            pa.string(),
            size=len(html),
        )

    return configure_small_batches(pages_df).select(
        "page_id", "url", extract_text_udf(col("html").cast("string")).alias("text")
    )


def extract_page_text(html: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    """Return the joined text of the page's blocks that the minimum cut labels as content."""
    blocks = parse_blocks(html)
    has_article = any(block.element.region == ARTICLE for block in blocks)
    region_log_odds = {
        ARTICLE: IN_ARTICLE_ODDS,
        UNMARKED: BESIDE_ARTICLE_ODDS if has_article else 0.0,
    }

    def compute_log_odds(block: TextBlock) -> float:
        clipped_logit = max(
            -MAX_SHAPE_ODDS,
            min(MAX_SHAPE_ODDS, sum(map(mul, weights, _extract_block_features(block)))),
        )
        return (
            clipped_logit
            + LINK_ODDS * block.link_share
            + region_log_odds.get(block.element.region, IN_BOILERPLATE_ODDS)
        )

    terminal_capacities = [
        round(compute_log_odds(block) * CAPACITY_PER_ODDS) for block in blocks
    ]
    edges = [
        (u, v, round(edge_weight * CAPACITY_PER_ODDS))
        for u, v, edge_weight in _iter_block_edges(blocks)
    ]
    return " ".join(
        blocks[index].text
        for index in sorted(find_min_cut_source_side(terminal_capacities, edges))
    )


def _extract_block_features(block: TextBlock) -> list[float]:
    ends_sentence = block.text[-1] in '.!?"”»。'
    in_prose_tag = block.element.tag in PROSE_TAGS
    return [
        1.0,
        math.log(len(block.text)),
        block.link_share,
        float(ends_sentence),
        float(in_prose_tag),
    ]


def _iter_block_edges(blocks: list[TextBlock]) -> Iterator[tuple[int, int, float]]:
    """Yield edges to each block's previous sibling and to its preceding block (weighted higher if close in the DOM)."""
    last_child_by_parent, prev_ancestors = {}, set()
    for index, block in enumerate(blocks):
        parent = block.element.parent or block.element
        ancestors = {block.element, parent, parent.parent or parent}
        if parent in last_child_by_parent:
            yield last_child_by_parent[parent], index, SIBLING_TIE
        if index:
            is_cousin = last_child_by_parent.get(
                parent
            ) != index - 1 and not ancestors.isdisjoint(prev_ancestors)
            yield index - 1, index, ADJACENT_TIE + COUSIN_TIE * is_cousin
        last_child_by_parent[parent], prev_ancestors = index, ancestors


def _extract_labelled_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    count = 0
    for html in (page.as_py() for batch in batches for page in batch["html"]):
        if blocks := [
            block for block in parse_blocks(html) if block.element.region != UNMARKED
        ]:
            labels = [block.element.region == ARTICLE for block in blocks]
            block_ids = np.arange(count, count := count + len(blocks))
            yield pa.record_batch(
                {
                    "features": list(map(_extract_block_features, blocks)),
                    "is_content": labels,
                    "ticket": block_ids,
                }
            )
