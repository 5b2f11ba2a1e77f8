"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass classifies each block independently by link density, length and stop-word density.
That leaves short blocks unresolved, and the second pass labels them from their nearest resolved
neighbours. See Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora". The
rules also use any markup that identifies the article or the surrounding boilerplate.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, chain, groupby

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from cabledger.llm.html_blocks import (
    ARTICLE,
    MAIN_REGION,
    UNMARKED,
    Block,
    parse_blocks,
)
from cabledger.llm.stop_words import STOP_WORDS
from cabledger.llm.text import chunked_udf, text_or_empty

GOOD = "good"
BAD = "bad"
NEAR_GOOD = "near good"
SHORT = "short"


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    max_link_density: float = 0.3
    max_link_density_in_article: float = 0.7
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.15
    high_stop_density: float = 0.25
    stop_words: frozenset[str] = STOP_WORDS


def main_text(
    html: Column | str, thresholds: BlockThresholds = BlockThresholds()
) -> Column:
    """Extract each page's content blocks in page order, one per line, without a shuffle.

    Returns an empty string for null or empty HTML and for pages containing only boilerplate.
    Malformed HTML is parsed as leniently as in a browser, and long pages are not truncated. The
    result depends only on the HTML, so duplicate pages give the same text whatever the other
    columns hold.
    """

    def extract_batch(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page(page, thresholds) for page in pages.to_pylist()], pa.string()
        )

    return coalesce(chunked_udf(extract_batch, "string")(text_or_empty(html)), lit(""))


def extract_page(html: str, thresholds: BlockThresholds = BlockThresholds()) -> str:
    """Extract the main text of a single page. See :func:`main_text`."""
    blocks = [block for block in parse_blocks(html) if not _is_boilerplate(block)]
    labelled = [(block, classify_block(block, thresholds)) for block in blocks]
    for region in (ARTICLE, MAIN_REGION):
        if _contains_article(region, labelled):
            # Region boundaries count as GOOD neighbours during label propagation.
            runs = groupby(labelled, lambda pair: pair[0].place.region >= region)
            texts = (
                _select_content_texts(list(run), GOOD)
                for is_inside, run in runs
                if is_inside
            )
            return "\n".join(chain.from_iterable(texts))
    has_good = any(label == GOOD for _, label in labelled)
    return "\n".join(_select_content_texts(labelled, BAD if has_good else GOOD))


def classify_block(block: Block, thresholds: BlockThresholds) -> str:
    """Classify a block independently of its neighbours (first pass)."""
    in_article = block.place.region > UNMARKED
    max_link_density = (
        thresholds.max_link_density_in_article
        if in_article
        else thresholds.max_link_density
    )
    if block.link_density > max_link_density:
        return BAD
    if len(block.text) < thresholds.short_length:
        return NEAR_GOOD if in_article or block.place.heading else SHORT
    words = block.text.lower().split()
    stop_density = sum(
        word.strip(".,;:!?") in thresholds.stop_words for word in words
    ) / len(words)
    if (
        stop_density >= thresholds.high_stop_density
        and len(block.text) >= thresholds.long_length
    ):
        return GOOD
    # Tables, code and unsupported languages lack stop words, but are content inside an article.
    is_candidate = (
        stop_density >= thresholds.low_stop_density or in_article or block.place.heading
    )
    return NEAR_GOOD if is_candidate else BAD


def propagate_labels(labels: Sequence[str], edge: str) -> list[str]:
    """Resolve remaining labels from the nearest ``GOOD`` or ``BAD`` on each side (second pass).

    ``NEAR_GOOD`` blocks are resolved first and need one ``GOOD`` neighbour. ``SHORT`` blocks then
    need two. ``edge`` is the label assumed before the first block and after the last.
    """

    def find_preceding_labels(ordered_labels: Sequence[str]) -> list[str]:
        filled = accumulate(
            ordered_labels, lambda acc, x: x if x in (GOOD, BAD) else acc, initial=edge
        )
        return list(filled)[:-1]

    for unresolved, quantifier in ((NEAR_GOOD, any), (SHORT, all)):
        neighbours = zip(
            find_preceding_labels(labels),
            find_preceding_labels(labels[::-1])[::-1],
            strict=True,
        )
        resolved = (
            GOOD if quantifier(label == GOOD for label in pair) else BAD
            for pair in neighbours
        )
        labels = [
            new if old == unresolved else old for old, new in zip(labels, resolved)
        ]
    return labels


def _select_content_texts(labelled: list[tuple[Block, str]], edge: str) -> list[str]:
    final_labels = propagate_labels([label for _, label in labelled], edge)
    return [
        block.text
        for (block, _), label in zip(labelled, final_labels, strict=True)
        if label == GOOD
    ]


def _is_boilerplate(block: Block) -> bool:
    return block.place.in_furniture or (
        block.place.in_article_header and not block.place.heading
    )


def _contains_article(region: int, labelled: list[tuple[Block, str]]) -> bool:
    """Return whether a marked region contains the main content rather than just a teaser."""
    candidates = [
        pair for pair in labelled if pair[0].place.region >= region and pair[1] != BAD
    ]
    if any(label == GOOD or block.place.heading == "h1" for block, label in candidates):
        return True
    return bool(candidates) and all(label != GOOD for _, label in labelled)
