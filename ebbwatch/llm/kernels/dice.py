"""Match text passages against licence templates using the Dice coefficient of word bigrams.

A licence notice is only a small part of a document, so matching is done on passages. A passage may
start and end at any template bigram, regardless of sentence and line boundaries. Sets of sizes
``a <= b`` can reach a Dice coefficient of ``t`` only if ``a / b >= t / (2 - t)``. This size filter
restricts each passage to a range of template sizes and is the only limit on passage length.
"""

import heapq
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ebbwatch.llm.kernels import arrays
from ebbwatch.llm.kernels.words import (
    SPACE,
    Words,
    hash_words,
    lookup_indices,
    hash_windows,
)

MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "licence": pa.string(),
            "dice": pa.float64(),
            "start": pa.int64(),
            "end": pa.int64(),
        }
    )
)

# Tokenise on lowercased ASCII letters and digits, and map spelling variants to a canonical form.
_NORMALISATION_TABLE = bytes(
    byte if bytes([byte]).isalnum() else SPACE for byte in range(256)
).lower()
_CANONICAL_SPELLINGS = {
    "https": "http",
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
}
_EPSILON = 1e-9


class Match(NamedTuple):
    """A passage, given as an inclusive range of bigrams, and its most similar template."""

    first: int
    last: int
    template: int
    overlap: int
    dice: float


class TemplateIndex:
    """Index from each bigram to the templates containing it, in ascending template size order."""

    def __init__(self, templates: Sequence[tuple[str, str]], threshold: float) -> None:
        self._threshold = threshold
        self._ratio = threshold / (2 - threshold)
        self._variants = hash_words(_CANONICAL_SPELLINGS)
        self._spellings = hash_words(_CANONICAL_SPELLINGS.values())
        words = Words.of(
            pa.array([text for _, text in templates], pa.string()), _NORMALISATION_TABLE
        )
        positions, template_ids = words.windows(2)
        self._known, codes = np.unique(
            self._bigrams(words)[positions], return_inverse=True
        )
        membership = np.zeros((len(self._known), len(templates)), np.int8)
        membership[codes, template_ids] = 1
        order = np.argsort(membership.sum(axis=0), kind="stable")
        self._has = np.ascontiguousarray(membership[:, order])
        self._sizes = self._has.sum(axis=0)
        self._needed = self._sizes * self._ratio - _EPSILON
        self._licences = [templates[index][0] for index in order]
        self._licence_codes = np.unique(self._licences, return_inverse=True)[1]
        if not len(self._sizes) or self._sizes[0] == 0:
            raise ValueError("There must be templates, each of two words or more.")

    def candidates(self, size: int) -> slice:
        """Return the templates that pass the size filter for a bigram set of the given size."""
        min_size = size * self._ratio - _EPSILON
        max_size = size / self._ratio + _EPSILON
        return slice(
            bisect_left(self._sizes, min_size), bisect_right(self._sizes, max_size)
        )

    def scan(self, texts: pa.Array) -> pa.Array:
        """Return each text's matches in order of position, with offsets in code points."""
        words = Words.of(texts, _NORMALISATION_TABLE)
        raw_bytes = arrays.column_bytes(texts)[0]
        bigrams = self._bigrams(words)
        codes = lookup_indices(self._known, bigrams)
        continuation_bytes = np.flatnonzero(raw_bytes & 0xC0 == 0x80)
        matches: list[list[dict]] = [[] for _ in range(len(texts))]
        for text_index, span, templates in self._promising_texts(words, codes):
            for match in self._matches(bigrams[span], codes[span], templates):
                first = span.start + match.first
                last = span.start + match.last
                bounds = words.starts[first], words.ends[last + 1]
                offsets = words.text_offsets[text_index], *bounds
                base, start, end = (
                    offsets - np.searchsorted(continuation_bytes, offsets)
                ).tolist()
                record = {"licence": self._licences[match.template], "dice": match.dice}
                matches[text_index].append(
                    record | {"start": start - base, "end": end - base}
                )
        return pa.array(matches, MATCHES_TYPE)

    def _bigrams(self, words: Words) -> np.ndarray:
        hashes = words.hashes()
        for variant, canonical in zip(self._variants, self._spellings, strict=True):
            hashes[hashes == variant] = canonical
        return hash_windows(hashes, 2)

    def _promising_texts(
        self, words: Words, codes: np.ndarray
    ) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Yield (text index, bigram slice, candidate templates) for texts with enough overlap."""
        for text_index in np.flatnonzero(words.counts > 1).tolist():
            span = slice(words.offsets[text_index], words.offsets[text_index + 1] - 1)
            known = list(set(codes[span][codes[span] >= 0].tolist()))
            if len(known) < self._needed[0]:
                continue
            if (
                templates := np.flatnonzero(
                    self._has[known].sum(axis=0) >= self._needed
                )
            ).size:
                yield text_index, span, templates

    def _matches(
        self, bigrams: np.ndarray, codes: np.ndarray, templates: np.ndarray
    ) -> list[Match]:
        """Greedily select a text's non-overlapping matches, highest score first.

        Start positions are queued by an upper bound on their score and evaluated only when they
        reach the top of the heap. This skips starts inside a long match while giving the same
        result as an exhaustive search.
        """
        previous = _find_previous_occurrences(bigrams)
        bounds = self._merit_bounds(codes, previous, templates)
        heap = [
            (-bounds[start], start, None) for start in np.flatnonzero(bounds).tolist()
        ]
        heapq.heapify(heap)
        selected: list[Match] = []
        while heap:
            _, start, match = heapq.heappop(heap)
            next_index = bisect_left(selected, (start,))
            # Adjacent bigrams share a word, so leave a one-bigram gap between matches.
            stop = (
                selected[next_index].first - 1
                if next_index < len(selected)
                else len(codes)
            )
            if start >= stop or (
                next_index and start <= selected[next_index - 1].last + 1
            ):
                continue
            if match and match.last < stop:
                insort(selected, match)
            elif match := self._best_passage(start, stop, codes, previous, templates):
                heapq.heappush(
                    heap, (-_match_score(match.overlap, match.dice), start, match)
                )
        return selected

    def _merit_bounds(
        self, codes: np.ndarray, previous: np.ndarray, templates: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on the match score for each start position.

        The bound assumes all remaining template bigrams are contiguous. It is 0 if too few remain.
        """
        is_last = np.ones(len(codes), bool)
        is_last[previous[previous >= 0]] = False
        known_positions = np.flatnonzero(codes >= 0)
        bounds = np.zeros(len(codes))
        for template in templates:
            hits = known_positions[self._has[codes[known_positions], template] > 0]
            remaining = is_last[hits][::-1].cumsum()[::-1]
            scores = _match_score(
                remaining, 2 * remaining / (remaining + self._sizes[template])
            )
            bounds[hits] = np.maximum(
                bounds[hits], scores * (remaining >= self._needed[template])
            )
        return bounds

    def _best_passage(
        self,
        start: int,
        stop: int,
        codes: np.ndarray,
        previous: np.ndarray,
        templates: np.ndarray,
    ) -> Match | None:
        """Return the best match from ``start`` ending before ``stop``; ties go to the longest."""
        limit = int(self._sizes[templates[-1]] / self._ratio + _EPSILON)
        unique = np.append(start + np.flatnonzero(previous[start:stop] < start), stop)[
            : limit + 1
        ]
        sizes = np.flatnonzero(codes[unique[:-1]] >= 0) + 1
        has_enough_known = (
            np.arange(1, len(sizes) + 1) >= sizes * self._ratio - _EPSILON
        )
        sizes = sizes[: np.flatnonzero(has_enough_known)[-1] + 1]
        templates = templates[templates < self.candidates(sizes[-1]).stop]
        if not templates.size:
            return None
        last_bigrams = unique[sizes] - 1
        membership = self._has[codes[unique[sizes - 1]]][:, templates]
        overlaps = membership.cumsum(axis=0)
        dice = 2 * overlaps / (sizes[:, None] + self._sizes[templates])
        ends = np.arange(len(last_bigrams))
        best = dice.argmax(1)
        licences = self._licence_codes[templates]
        overlap = overlaps[ends, best]
        max_dice = dice[ends, best]
        is_tied = (
            (dice == max_dice[:, None]) & (licences != licences[best, None])
        ).any(axis=1)
        is_trimmed = membership[0, best] & membership[ends, best] > 0
        is_valid = (max_dice >= self._threshold - _EPSILON) & is_trimmed & ~is_tied
        if not is_valid.any():
            return None
        end = (_match_score(overlap, max_dice) * is_valid).argmax()
        template = int(templates[best[end]])
        return Match(
            start,
            int(last_bigrams[end]),
            template,
            int(overlap[end]),
            float(max_dice[end]),
        )


def _find_previous_occurrences(bigrams: np.ndarray) -> np.ndarray:
    """Return the index of each bigram's previous occurrence, or -1 if there is none."""
    order = np.argsort(bigrams, kind="stable")
    previous = np.empty(len(bigrams), np.int32)
    previous[order] = np.where(
        arrays.is_run_start(bigrams[order]), -1, np.roll(order, 1)
    )
    return previous


def _match_score(
    overlap: np.ndarray | int, dice: np.ndarray | float
) -> np.ndarray | float:
    """Weight similarity by overlap so that a full licence text outranks a notice inside it."""
    return overlap * (dice * dice) * (dice * dice)
