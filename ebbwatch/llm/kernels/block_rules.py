"""Two-pass, rule-based classifier that separates a page's main content from boilerplate.

The first pass classifies each block independently by length, link density and stop-word density.
In the second, undecided blocks inherit a label from their nearest decided neighbours.

Markup is used where available. Boilerplate blocks (menus, adverts, comments, etc.) are removed
first, so that an advert between two paragraphs does not separate them. If the layout identifies
the article's elements, only those are classified and their boundaries count as good neighbours;
otherwise the boundaries count as bad ones. These relaxed rules apply only to prose and table
markup. Other blocks in the article must also pass the rules for pages without article markup.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import compress
from typing import NamedTuple

from ebbwatch.llm.kernels.html_blocks import HEADINGS, Block, split_blocks
from ebbwatch.llm.kernels.page_layout import remove_boilerplate
from ebbwatch.llm.stop_words import STOP_WORDS

GOOD = "good"
NEARLY_GOOD = "nearly good"
SHORT = "short"
BAD = "bad"

_PROSE_TAGS = HEADINGS | {"blockquote", "dd", "li", "p", "pre"}
_CONTENT_TAGS = _PROSE_TAGS | {"caption", "dt", "figcaption", "summary", "td", "th"}
_FULL_STOP = re.compile(r"\.(?!\w)|[。।۔]")
_LEGAL_NOTICE = re.compile(
    r"©|all rights reserved|\b(?:uses?|accept) cookies", re.IGNORECASE
)


class _Neighbour(NamedTuple):
    """A decided neighbour: the depth of the lowest common ancestor, and the neighbour's label."""

    depth: int
    is_good: bool


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for first-pass block classification.

    Attributes:
        short_length: Minimum character count to classify a block without context.
        long_length: Minimum character count to label a block good without context.
        few_stop_words: Minimum stop-word density for a block to count as prose.
        many_stop_words: Minimum stop-word density to label a block good without context.
        max_link_density: Maximum fraction of characters in links; blocks above it are bad.
        stop_words: Lowercase stop words of the expected languages.
    """

    short_length: int = 70
    long_length: int = 200
    few_stop_words: float = 0.08
    many_stop_words: float = 0.16
    max_link_density: float = 0.5
    stop_words: frozenset[str] = STOP_WORDS

    def main_text(self, html: str) -> str:
        """Extract the page's main text, one block per line."""
        blocks, in_article = remove_boilerplate(*split_blocks(html))
        labels = [self.judge(block, in_article) for block in blocks]
        if not in_article and GOOD not in labels and NEARLY_GOOD in labels:
            candidates = [
                index for index, label in enumerate(labels) if label == NEARLY_GOOD
            ]
            labels[max(candidates, key=lambda index: len(blocks[index].text))] = GOOD
        keep_mask = inherit_labels(blocks, labels, in_article)
        if in_article:
            keep_mask = self._without_strays(blocks, keep_mask)
        return "\n".join(
            block.text
            for block, is_good in zip(blocks, keep_mask, strict=True)
            if is_good
        )

    def judge(self, block: Block, in_article: bool) -> str:
        """Classify a block without context. With ``in_article``, only links can make it bad."""
        length = len(block.text)
        if block.link_length > self.max_link_density * length:
            return SHORT if in_article and block.element.tag == "h1" else BAD
        if not in_article and self._is_notice(block):
            return BAD
        if length < self.short_length:
            return SHORT
        words = block.text.lower().split()
        stop_word_density = sum(map(self.stop_words.__contains__, words)) / len(words)
        if stop_word_density < self.few_stop_words:
            return SHORT if in_article or block.element.tag in _PROSE_TAGS else BAD
        is_good = (
            stop_word_density >= self.many_stop_words and length >= self.long_length
        )
        return GOOD if is_good else NEARLY_GOOD

    def _without_strays(
        self, blocks: Sequence[Block], kept: Sequence[bool]
    ) -> list[bool]:
        """Refine the ``kept`` mask by applying all rules to article blocks outside content tags.

        If the length and stop-word rules would reject most of the article, it may be verse or in an
        unsupported language. In that case, blocks with a full stop are also kept. If, in addition,
        no block is good without context, only legal notices are dropped.
        """
        labels, lenient_mask = [], []
        for block, is_kept in zip(blocks, kept, strict=True):
            is_content = _is_content(block)
            lenient_mask.append(is_kept and (is_content or not self._is_notice(block)))
            label = (
                BAD if not is_kept else GOOD if is_content else self.judge(block, False)
            )
            labels.append(GOOD if label == NEARLY_GOOD else label)
        strict_mask = inherit_labels(blocks, labels, False)
        lengths = [len(block.text) for block in blocks]
        if 2 * sum(compress(lengths, strict_mask)) >= sum(
            compress(lengths, lenient_mask)
        ):
            return strict_mask
        if all(self.judge(block, True) != GOOD for block in blocks):
            return lenient_mask
        return [
            passes_strict or (passes_lenient and bool(_FULL_STOP.search(block.text)))
            for block, passes_strict, passes_lenient in zip(
                blocks, strict_mask, lenient_mask, strict=True
            )
        ]

    def _is_notice(self, block: Block) -> bool:
        return len(block.text) < self.long_length and bool(
            _LEGAL_NOTICE.search(block.text)
        )


def _is_content(block: Block) -> bool:
    parent = block.element.parent
    return block.element.tag in _CONTENT_TAGS or (
        parent is not None and parent.tag in _PROSE_TAGS
    )


def inherit_labels(
    blocks: Sequence[Block], labels: Sequence[str], boundary_is_good: bool
) -> list[bool]:
    """Return a keep mask, resolving undecided blocks from their nearest decided neighbours.

    If the neighbours disagree, the one closer in the DOM tree takes precedence. On a tie, or within
    a marked article, the block is kept if it is nearly good or marked up as prose. A heading is
    kept with the text that follows it.
    """
    ancestor_depths = [block.joint_depth for block in blocks]
    previous_neighbours = _find_previous_decided(
        labels, ancestor_depths, boundary_is_good
    )
    next_neighbours = _find_previous_decided(
        labels[::-1], [0, *ancestor_depths[:0:-1]], boundary_is_good
    )[::-1]
    keep_mask = []
    for block, label, previous, following in zip(
        blocks, labels, previous_neighbours, next_neighbours, strict=True
    ):
        is_prose = label == NEARLY_GOOD or block.element.tag in _PROSE_TAGS
        if label in (GOOD, BAD):
            keep_mask.append(label == GOOD)
        elif previous.is_good == following.is_good:
            keep_mask.append(following.is_good)
        elif block.element.tag in HEADINGS:
            keep_mask.append(following.is_good or block.element.tag == "h1")
        elif previous.depth != following.depth:
            keep_mask.append(
                max(previous, following).is_good or (boundary_is_good and is_prose)
            )
        else:
            keep_mask.append(is_prose)
    return keep_mask


def _find_previous_decided(
    labels: Iterable[str], ancestor_depths: Iterable[int], boundary_is_good: bool
) -> list[_Neighbour]:
    neighbours = []
    depth = 0
    is_good = boundary_is_good
    follows_decided = False
    for label, ancestor_depth in zip(labels, ancestor_depths, strict=False):
        depth = ancestor_depth if follows_decided else min(depth, ancestor_depth)
        neighbours.append(_Neighbour(depth, is_good))
        if follows_decided := label in (GOOD, BAD):
            is_good = label == GOOD
    return neighbours
