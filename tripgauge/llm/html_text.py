"""Extract the main text of web pages, using a minimum cut to remove boilerplate.

A classifier scores each block's log-odds of being content from its text features and layout
region. The score becomes the capacity of the block's edge to the source or sink. Edges between
consecutive blocks and between siblings penalise giving them different labels. As a result, a
single link or word inside an article is kept, while a list of links is dropped.

The text model is trained on the crawl itself: blocks in an ``article`` element are the positive
examples, and blocks marked up as boilerplate are the negative ones.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from tripgauge.llm import html_layout as layout
from tripgauge.llm.frames import text_bytes
from tripgauge.llm.html_blocks import Block, Box, parse_page
from tripgauge.llm.min_cut import solve_min_cut

# Log-odds coefficients for `_extract_features`. Training starts from and regularises towards them.
PRIOR_WEIGHTS = (-3.0, 0.6, -1.0, 0.5, 1.5, 1.5)

_PRIOR_STRENGTH = 5.0
_NEWTON_STEPS = 50
_MAX_TEXT_LOG_ODDS = 3.0
_LINK_LOG_ODDS = -4.0
_REGION_LOG_ODDS = {
    layout.IN_ARTICLE: 4.0,
    layout.IN_BODY_TEXT: 3.25,
    layout.UNDECIDED: 0.5,
    # A high text score outweighs this penalty, so prose outside the main box can be kept.
    layout.ELSEWHERE: -1.5,
    layout.SIDE_NOTE: -3.5,
    layout.IN_CLUTTER: -15.0,
}
_NEIGHBOUR_COST = 2.0
_SIBLING_COST = 1.0
_CAPACITY_SCALE = 100


def extract_main_text(
    pages: DataFrame, weights: Sequence[float] | None = None
) -> DataFrame:
    """Replace the ``html`` column with ``text``, the page's content blocks joined by spaces.

    Character references are decoded and whitespace is collapsed. Null, empty and boilerplate-only
    pages produce an empty string. Malformed markup is parsed on a best-effort basis. If
    ``weights`` is omitted, the classifier is fitted on ``pages``. Duplicate rows are preserved.
    Other columns pass through, including nulls, but an existing ``text`` column is overwritten.
    """
    model_weights = tuple(fit_block_classifier(pages) if weights is None else weights)

    @arrow_udf("string")
    def extract(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_page_text(_decode_html(html), model_weights)
                for html in html_batch
            ],
            pa.string(),
        )

    return pages.withColumn("text", extract(text_bytes("html"))).drop("html")


def fit_block_classifier(pages: DataFrame, sample_size: int = 2000) -> list[float]:
    """Fit logistic regression weights on a hash-based sample of about ``sample_size`` pages.

    There are only a few hundred distinct feature vectors, and only their counts are collected to
    the driver. Returns `PRIOR_WEIGHTS` if there are no labelled blocks.
    """
    hash_bucket = pmod(xxhash64("html"), lit(max(1, pages.count())))
    counts = (
        pages.where(hash_bucket < sample_size)
        .select(text_bytes("html").alias("html"))
        .mapInArrow(_count_examples, "example array<bigint>, blocks bigint")
        .groupBy("example")
        .agg(F.sum("blocks"))
        .collect()
    )
    examples = np.array(
        [[*example, n_blocks] for example, n_blocks in sorted(counts)], float
    )
    examples = examples.reshape(-1, len(PRIOR_WEIGHTS) + 2)
    return (
        _fit_logistic(examples[:, :-2], examples[:, -2], examples[:, -1])
        .round(3)
        .tolist()
    )


def extract_page_text(html: str, weights: Sequence[float] = PRIOR_WEIGHTS) -> str:
    _, boxes, blocks = page = parse_page(html)
    regions = layout.classify_regions(page)
    block_scores = []
    for block, region in zip(blocks, regions):
        features = _extract_features(block, boxes[block.box])
        text_score = sum(map(mul, weights, features))
        if region == layout.ELSEWHERE:
            # This region has no training examples, so the model may mistake any short paragraph
            # for prose. Cap the score at the prior's.
            text_score = min(text_score, sum(map(mul, PRIOR_WEIGHTS, features)))
        text_score = max(-_MAX_TEXT_LOG_ODDS, min(_MAX_TEXT_LOG_ODDS, text_score))
        log_odds = (
            text_score + _REGION_LOG_ODDS[region] + _LINK_LOG_ODDS * block.link_share**2
        )
        block_scores.append(round(_CAPACITY_SCALE * log_odds))
    edges = [
        (
            src,
            dst,
            round(
                _CAPACITY_SCALE * cost * _region_edge_weight(regions[src], regions[dst])
            ),
        )
        for src, dst, cost in _smoothness_edges(boxes, blocks)
    ]
    return " ".join(
        block.text for block in compress(blocks, solve_min_cut(block_scores, edges))
    )


def _extract_features(block: Block, box: Box) -> tuple[int, ...]:
    """Return the block's feature vector.

    The features are the intercept, log2 word count, link density in quarters, and flags for
    sentence-ending punctuation, paragraph tags and heading tags.
    """
    return (
        1,
        min(8, (block.text.count(" ") + 1).bit_length()),
        round(4 * block.link_share),
        int(block.text[-1] in ".!?。"),
        int(box.tag in layout.PARAGRAPH_TAGS),
        int(box.tag in layout.HEADING_TAGS),
    )


def _smoothness_edges(
    boxes: list[Box], blocks: list[Block]
) -> Iterator[tuple[int, int, float]]:
    last_child: dict[int, int] = {}
    for i, block in enumerate(blocks):
        if i:
            yield i - 1, i, _NEIGHBOUR_COST / max(1, block.steps)
        parent = boxes[block.box].parent
        if parent in last_child:
            yield last_child[parent], i, _SIBLING_COST
        last_child[parent] = i


def _region_edge_weight(src_region: str, dst_region: str) -> float:
    """Return the edge cost multiplier, which makes cuts cheaper at region boundaries."""
    return 1.0 if src_region == dst_region else 0.05


def _count_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    labels = {layout.IN_ARTICLE: 1, layout.IN_CLUTTER: 0}
    counts: Counter[tuple[int, ...]] = Counter()
    for batch in batches:
        for html in batch["html"]:
            page = parse_page(_decode_html(html))
            for block, region in zip(page.blocks, layout.classify_regions(page)):
                if region in labels:
                    counts[
                        *_extract_features(block, page.boxes[block.box]), labels[region]
                    ] += 1
    if counts:
        yield pa.record_batch(
            {"example": list(map(list, counts)), "blocks": list(counts.values())}
        )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    prior = np.array(PRIOR_WEIGHTS)
    weights = prior.copy()
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (counts * (probs - labels)) + _PRIOR_STRENGTH * (
            weights - prior
        )
        hessian = (features.T * (counts * probs * (1 - probs))) @ features
        step = np.linalg.solve(hessian + _PRIOR_STRENGTH * np.eye(len(prior)), gradient)
        weights -= step / max(1.0, 2 * np.abs(step).max())
    return weights


def _decode_html(html: pa.Scalar) -> str:
    return html.as_py().decode("utf-8-sig", errors="replace")
