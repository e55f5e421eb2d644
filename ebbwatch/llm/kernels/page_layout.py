"""Locate a page's main content using element names and DOM structure."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate

from ebbwatch.llm.kernels import html_blocks
from ebbwatch.llm.kernels.html_blocks import HEADINGS, Block, Element

_COMMENTS_HEADING = re.compile(
    r"\W*\d*\s*(?:(?:reader )?comments?|leave a \w+|commentaires?|kommentare?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
# Dates, times and attribution keywords found in comment bylines.
_BYLINE_PATTERN = re.compile(
    r"\d[-/.]\d\d?[-/.]\d|\d:\d\d|\b\d\d?,? (?:\w+ )?\d{4}\b|\b(?:ago|posted|says|wrote)\b",
    re.IGNORECASE,
)
_MAX_BYLINE_LENGTH = 70
_ENTRY_TAGS = frozenset("article div li".split())

_Hints = dict[Element, frozenset[str]]


def remove_boilerplate(
    blocks: list[Block], elements: list[Element]
) -> tuple[list[Block], bool]:
    """Return the candidate content blocks and whether they are known to be the article."""
    for comment in _find_unmarked_comments(blocks, elements):
        comment.hint = html_blocks.FURNITURE
    hints = _propagate_hints(elements)
    candidates = list(_iter_content_blocks(blocks, hints))
    article = [
        block for block in candidates if html_blocks.ARTICLE in hints[block.element]
    ]
    if article and 3 * _non_link_text_length(article) >= _non_link_text_length(
        candidates
    ):
        return _recompute_joint_depths(blocks, article), True
    column = _select_main_column(blocks, candidates, elements)
    has_menu = any(2 * block.link_length > len(block.text) for block in column)
    return (
        _recompute_joint_depths(blocks, column),
        len(column) < len(candidates) and not has_menu,
    )


def _iter_content_blocks(blocks: list[Block], hints: _Hints) -> Iterator[Block]:
    comments_depth, has_text = None, False
    for block in blocks:
        if comments_depth is not None and block.joint_depth < comments_depth:
            comments_depth = None
        block_hints = hints[block.element]
        is_heading = block.element.tag in HEADINGS
        if html_blocks.FURNITURE in block_hints:
            continue
        if has_text and is_heading and _COMMENTS_HEADING.fullmatch(block.text):
            comments_depth = block.element.parent.depth
        is_headline = is_heading and html_blocks.ARTICLE in block_hints
        if comments_depth is None and (
            html_blocks.HEADER not in block_hints or is_headline
        ):
            has_text = True
            yield block


def _find_unmarked_comments(
    blocks: list[Block], elements: list[Element]
) -> Iterator[Element]:
    """Yield unlabelled comments: sibling elements that each start or end with a byline or link.

    They must follow both the headline and prose at least half as long as the longest entry. This
    avoids misclassifying the article as a comment and preserves pages made up of such entries.
    """
    threads = defaultdict(list)
    for element in elements:
        first = element.first_block
        last = element.end_block - 1
        if (
            element.tag not in _ENTRY_TAGS
            or first >= last
            or blocks[first].element.tag in HEADINGS
        ):
            continue
        if _is_byline(blocks[first]) or _is_byline(blocks[last]):
            threads[element.parent, element.tag, element.classes].append(element)
    h1_end = max(
        (element.end_block for element in elements if element.tag == "h1"), default=0
    )
    lengths = (len(block.text) - block.link_length for block in blocks)
    prose_offsets = list(
        accumulate((n * (n >= _MAX_BYLINE_LENGTH) for n in lengths), initial=0)
    )
    for entries in threads.values():
        preceding_length = prose_offsets[entries[0].first_block] - prose_offsets[h1_end]
        if len(entries) > 1 and 2 * preceding_length >= max(
            entry.length for entry in entries
        ):
            yield from entries


def _is_byline(block: Block) -> bool:
    if len(block.text) >= _MAX_BYLINE_LENGTH or block.text.endswith((".", "!", "?")):
        return False
    return 2 * block.link_length > len(block.text) or bool(
        _BYLINE_PATTERN.search(block.text)
    )


def _select_main_column(
    blocks: list[Block], candidates: list[Block], elements: list[Element]
) -> list[Block]:
    """Return the candidates in the smallest element containing the headline and most of the text.

    Sections and elements with a same-class sibling are skipped, as they hold only part of the
    article.
    """
    node = next(
        (block.element.parent for block in candidates if block.element.tag == "h1"),
        None,
    )
    if node is None:
        return candidates
    content_ids = set(map(id, candidates))
    lengths = (
        _non_link_text_length([b]) if id(b) in content_ids else 0 for b in blocks
    )
    offsets = list(accumulate(lengths, initial=0))
    class_counts = Counter(
        (elem.parent, elem.classes) for elem in elements if elem.classes
    )
    while node.parent:
        has_most_text = (
            2 * (offsets[node.end_block] - offsets[node.first_block]) > offsets[-1]
        )
        if (
            has_most_text
            and node.tag != "section"
            and class_counts[node.parent, node.classes] < 2
        ):
            break
        node = node.parent
    return [
        b for b in blocks[node.first_block : node.end_block] if id(b) in content_ids
    ]


def _propagate_hints(elements: list[Element]) -> _Hints:
    """Return each element's hints, including those inherited from its ancestors.

    A form or boilerplate-named element that contains the headline and most of the page is treated
    as a layout wrapper rather than boilerplate.
    """
    root, headline_ancestors = elements[0], set()
    for element in elements:
        ancestor = element.parent if element.tag in ("h1", "main") else None
        while ancestor and ancestor not in headline_ancestors:
            headline_ancestors.add(ancestor)
            ancestor = ancestor.parent
    hints = {root: frozenset()}
    for element in elements[1:]:
        hint = element.hint
        if hint == html_blocks.NAMED_FURNITURE:
            is_wrapper = (
                element in headline_ancestors and 2 * element.length > root.length
            )
            hint = None if is_wrapper else html_blocks.FURNITURE
        hints[element] = (
            hints[element.parent] | {hint} if hint else hints[element.parent]
        )
    return hints


def _recompute_joint_depths(blocks: list[Block], selected: list[Block]) -> list[Block]:
    """Return the selected blocks with ``joint_depth`` adjusted for removed blocks between them."""
    selected_ids = set(map(id, selected))
    result = []
    depth = None
    for block in blocks:
        depth = block.joint_depth if depth is None else min(depth, block.joint_depth)
        if id(block) in selected_ids:
            result.append(Block(block.text, block.link_length, block.element, depth))
            depth = None
    return result


def _non_link_text_length(blocks: Iterable[Block]) -> int:
    return sum(len(block.text) - block.link_length for block in blocks)
