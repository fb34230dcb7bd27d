"""Extract the main text of web pages with a two-pass, rule-based block classifier.

Based on Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011). The first
pass classifies each block independently by length, link density and stop word density. The second
labels the ambiguous blocks using their nearest good or bad neighbours.

Semantic markup takes precedence where present. Blocks in menus, footers, ads, comments and the like
are boilerplate. If a page marks up its article, everything outside it is dropped. Inside it, low stop
word density only makes a block ambiguous, which preserves tables, code and other languages.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from barloom.llm.batches import iter_strings
from barloom.llm.html_blocks import IN_ARTICLE, IN_MAIN, Block, extract_blocks

# The most common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    a about all an and are as at be been but by can for from had has have he her his if in is it its
    not of on or she that the their there they this to was we were which who will with would you
    aber als am auch auf aus bei das dass dem den der des die ein eine einen er es für hat ich im ist
    mit nach nicht sich sie sind und von war wie wird zu zum
    au aux avec ce cette dans de du elle en est et il ils la le les mais ne nous ou par pas plus pour
    que qui se son sont sur un une
    al como con del el ha las lo los más no o para pero por su sus una y
    """.split())

GOOD = "good"
BAD = "bad"
NEAR_GOOD = "near good"
SHORT = "short"
_PUNCTUATION = ".,;:!?\"'()«»“”„¿¡"


class Neighbour(NamedTuple):
    """The label of a nearby good or bad block and the number of ancestors shared with it."""

    label: str
    shared_depth: float


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass classification. Lengths are in characters."""

    max_link_density: float = 0.35
    max_link_density_in_article: float = 0.65
    short_length: int = 70
    long_length: int = 200
    low_stop_density: float = 0.10
    high_stop_density: float = 0.18
    stop_words: frozenset[str] = STOP_WORDS

    def classify(self, block: Block, in_article: bool) -> str:
        """Classify a block independently of its neighbours (first pass)."""
        link_density_limit = (
            self.max_link_density_in_article if in_article else self.max_link_density
        )
        if block.furniture or block.link_chars > link_density_limit * len(block.text):
            return BAD
        is_likely_boilerplate = (
            block.link_chars or "©" in block.text
        ) and not in_article
        if len(block.text) < self.short_length:
            return BAD if is_likely_boilerplate else SHORT
        words = block.text.lower().split()
        stop_density = sum(
            word.strip(_PUNCTUATION) in self.stop_words for word in words
        ) / len(words)
        if (
            stop_density >= self.high_stop_density
            and len(block.text) >= self.long_length
        ):
            return GOOD
        if in_article or (
            stop_density >= self.low_stop_density and "©" not in block.text
        ):
            return NEAR_GOOD
        # A block of only a dozen or so words may lack stop words by chance.
        return (
            SHORT
            if len(block.text) < self.long_length and not is_likely_boilerplate
            else BAD
        )


def extract_main_text(
    pages_df: DataFrame,
    rules: BlockRules = BlockRules(),
    *,
    html_column: str = "html",
    text_column: str = "text",
) -> DataFrame:
    """Add a text column by applying `extract_page_text` to each row's full HTML, without a shuffle.

    The text is empty if the page is null or has no main content. Duplicate rows are preserved,
    and an existing `text_column` is overwritten.
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            (extract_page_text(page, rules) for page in iter_strings(html_batch)),
            pa.string(),
            size=len(html_batch),
        )

    return pages_df.withColumn(
        text_column, extract_text_udf(pages_df[html_column].cast("string"))
    )


def extract_page_text(page: str, rules: BlockRules = BlockRules()) -> str:
    """Return the text of a page's good blocks in document order, joined by single spaces."""
    blocks = _unmark_page_wrappers(extract_blocks(page))
    article_blocks = _find_article_blocks(blocks, rules)
    labels = [
        rules.classify(block, in_article=bool(article_blocks))
        for block in article_blocks or blocks
    ]
    if article_blocks:
        # Bad blocks inside an article are embedded boilerplate and should not affect their neighbours' labels.
        blocks = [block for block, label in zip(article_blocks, labels) if label != BAD]
        labels = [label for label in labels if label != BAD]
    else:
        labels = _apply_fallback_labels(blocks, labels)
    labels = propagate_labels(
        labels,
        [block.shared_depth for block in blocks],
        GOOD if article_blocks else BAD,
    )
    return " ".join(block.text for block, label in zip(blocks, labels) if label == GOOD)


def propagate_labels(
    labels: list[str], shared_depths: list[int], boundary_label: str
) -> list[str]:
    """Resolve ambiguous labels from the nearest good or bad neighbours (second pass).

    A near-good block becomes good if either neighbour is good. A short block then takes the label
    of the neighbour with which it shares more ancestors; on a tie, it is good only if both are.
    `boundary_label` is the label assumed before the first block and after the last.
    """

    def resolve_label(label: str, *neighbours: Neighbour) -> str:
        if label == NEAR_GOOD:
            return (
                GOOD
                if any(neighbour.label == GOOD for neighbour in neighbours)
                else BAD
            )
        return max(
            neighbours,
            key=lambda neighbour: (neighbour.shared_depth, neighbour.label == BAD),
        ).label

    for ambiguous_label in (NEAR_GOOD, SHORT):
        contexts = zip(
            labels, *_find_labelled_neighbours(labels, shared_depths, boundary_label)
        )
        labels = [
            resolve_label(label, *pair) if label == ambiguous_label else label
            for label, *pair in contexts
        ]
    return labels


def _find_labelled_neighbours(
    labels: list[str], shared_depths: list[int], boundary_label: str
) -> tuple[list[Neighbour], ...]:
    """Return two lists: each block's nearest preceding and nearest following good or bad neighbour."""

    def forward_fill(labels: list[str], depths: list[int]) -> Iterator[Neighbour]:
        nearest = Neighbour(boundary_label, 0)
        for label, depth in zip(labels, depths):
            nearest = Neighbour(nearest.label, min(nearest.shared_depth, depth))
            yield nearest
            if label in (GOOD, BAD):
                nearest = Neighbour(label, math.inf)

    return (
        list(forward_fill(labels, shared_depths)),
        list(forward_fill(labels[::-1], [0, *shared_depths[:0:-1]]))[::-1],
    )


def _apply_fallback_labels(blocks: list[Block], labels: list[str]) -> list[str]:
    """Apply heuristics for cases that label propagation cannot resolve on pages with no main article markup.

    If no block is good, near-good blocks are promoted. Teasers and prose outside the title's container,
    such as unmarked comments, become bad. A heading that precedes good text becomes good unless it is bad.
    """
    if GOOD not in labels:
        labels = [GOOD if label == NEAR_GOOD else label for label in labels]
    container_mask = _title_container_mask(
        blocks, [label in (GOOD, NEAR_GOOD) for label in labels]
    )
    labels = [
        label if in_container and block.scope != IN_ARTICLE else BAD
        for block, label, in_container in zip(blocks, labels, container_mask)
    ]
    _, next_neighbours = _find_labelled_neighbours(
        labels, [block.shared_depth for block in blocks], BAD
    )
    return [
        (
            GOOD
            if block.heading and label != BAD and next_neighbour.label == GOOD
            else label
        )
        for block, label, next_neighbour in zip(blocks, labels, next_neighbours)
    ]


def _title_container_mask(blocks: list[Block], prose_mask: list[bool]) -> list[bool]:
    """Flag the blocks in the innermost element that contains the title and at least half of the prose."""
    title_index = next(
        (
            i
            for i, block in enumerate(blocks)
            if block.heading == "h1" and not block.furniture
        ),
        None,
    )
    if title_index is None:
        return [True] * len(blocks)
    depths = [block.shared_depth for block in blocks]
    title_shared_depths = [
        *list(accumulate(depths[title_index:0:-1], min))[::-1],
        math.inf,
        *accumulate(depths[title_index + 1 :], min),
    ]
    prose_chars_by_depth = Counter()
    for block, depth, is_prose in zip(blocks, title_shared_depths, prose_mask):
        prose_chars_by_depth[depth] += is_prose * len(block.text)
    descending_depths = sorted(prose_chars_by_depth, reverse=True)
    cumulative_chars = list(
        accumulate(prose_chars_by_depth[depth] for depth in descending_depths)
    )
    min_depth = descending_depths[
        bisect_left(cumulative_chars, cumulative_chars[-1] / 2)
    ]
    return [depth >= min_depth for depth in title_shared_depths]


def _unmark_page_wrappers(blocks: list[Block]) -> list[Block]:
    """Clear the boilerplate marker of elements that wrap the title and most of the text, e.g. a page-wide form."""
    title_ancestors = {
        element
        for block in blocks
        if block.heading == "h1"
        for element in block.furniture
    }
    if title_ancestors:
        chars_by_element = Counter()
        total_chars = sum(len(block.text) for block in blocks)
        for block in blocks:
            chars_by_element.update(
                dict.fromkeys(
                    block.furniture,
                    0 if block.heading else len(block.text) - block.link_chars,
                )
            )
        wrappers = {
            element
            for element in title_ancestors
            if 2 * chars_by_element[element] > total_chars
        }
        if not any(block.scope and not block.furniture for block in blocks):
            for block in blocks:
                block.furniture = tuple(
                    element for element in block.furniture if element not in wrappers
                )
    return blocks


def _find_article_blocks(blocks: list[Block], rules: BlockRules) -> list[Block]:
    """Return the blocks marked up as main content, or an empty list if they are only a teaser."""
    blocks = [block for block in blocks if not block.furniture]
    for scope in (IN_ARTICLE, IN_MAIN):
        in_scope = [block for block in blocks if block.scope >= scope]
        if any(block.heading == "h1" for block in in_scope):
            return in_scope
        good_out_of_scope = (
            block
            for block in blocks
            if block.scope < scope and rules.classify(block, False) == GOOD
        )
        if in_scope and 2 * _count_non_link_chars(in_scope) >= _count_non_link_chars(
            list(good_out_of_scope)
        ):
            return in_scope
    return []


def _count_non_link_chars(blocks: list[Block]) -> int:
    return sum(len(block.text) - block.link_chars for block in blocks)
