"""Grouped prefix join within one tile: a self-join of one bounded pack of documents, or a join of two packs."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np


class Member(NamedTuple):
    """A document in a tile. `component` is the id of its currently known connected component."""

    component: int
    size: int
    prefix: bytes
    text: str


class Link(NamedTuple):
    a: int
    b: int
    similarity: float


def _filter_group_pairs(
    groups: Sequence[tuple[int, bytes]], threshold: Fraction
) -> np.ndarray:
    """Return a boolean matrix of the (size, prefix) group pairs that pass the prefix, length and position filters.

    The overlap of two sets is bounded by the shingles remaining in each from their first common shingle onward.
    This gives an upper bound on the size of a matching set, `max_match_size`.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    postings = defaultdict(list)
    for group, (size, prefix) in enumerate(groups):
        min_overlap = -(-size * numerator // denominator)
        for remaining, shingle in enumerate(
            reversed(memoryview(prefix).cast("q")), min_overlap
        ):
            postings[shingle].append(
                (group, size, remaining * (numerator + denominator) // numerator - size)
            )
    is_candidate = np.eye(len(groups), dtype=bool)
    for posting_list in postings.values():
        if len(posting_list) > 1:
            group, size, max_match_size = np.array(posting_list).T
            within_bound = size <= max_match_size[:, None]
            is_candidate[group[:, None], group] |= within_bound & within_bound.T
    return is_candidate


def _build_shingle_bitset(
    text: str, width: int, shingle_ids: dict[tuple[bytes, ...], int]
) -> int:
    """Encode the text's shingles as an integer bitset, keying bit positions on the words rather than a hash."""
    words = text.encode().lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(width, len(words)))), strict=False
    )
    bit_positions = [
        shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles
    ]
    bits = np.zeros(len(shingle_ids), bool)
    bits[bit_positions] = True
    return int.from_bytes(np.packbits(bits, bitorder="little"), "little")


class Tile:
    """A similarity join within one pack or between two packs.

    Members with the same size and prefix form a group, and the filters run once per pair of groups. Only the
    group pairs that pass are expanded into member pairs and verified.
    """

    def __init__(
        self, packs: Sequence[Sequence[Member]], width: int, threshold: Fraction
    ) -> None:
        self._packs = packs
        self._width = width
        self._threshold = threshold
        self._members = [member for pack in packs for member in pack]
        self._numbering: dict[tuple[bytes, ...], int] = {}
        self._bit_sets: dict[int, int] = {}

    def _candidates(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each member index of the last pack with the earlier first-pack indices that pass the filters."""
        groups: dict[tuple[int, bytes], int] = {}
        group_ids = np.array(
            [
                groups.setdefault((member.size, member.prefix), len(groups))
                for member in self._members
            ]
        )
        is_candidate = _filter_group_pairs(list(groups), self._threshold)
        for row in range(len(group_ids) - len(self._packs[-1]), len(group_ids)):
            yield row, np.flatnonzero(
                is_candidate[group_ids[row], group_ids[: min(row, len(self._packs[0]))]]
            )

    def _shingles(self, row: int) -> int:
        if row not in self._bit_sets:
            self._bit_sets[row] = _build_shingle_bitset(
                self._members[row].text, self._width, self._numbering
            )
        return self._bit_sets[row]

    def _verify(self, row: int, other: int) -> float | None:
        """Return the Jaccard similarity of two members, or None if it is below the threshold."""
        left = self._shingles(row)
        right = self._shingles(other)
        overlap = (left & right).bit_count()
        union = (left | right).bit_count()
        return (
            overlap / union
            if self._threshold.denominator * overlap
            >= self._threshold.numerator * union
            else None
        )

    def all_links(self) -> Iterator[Link]:
        for row, candidates in self._candidates():
            for other in candidates.tolist():
                if similarity := self._verify(row, other):
                    yield Link(
                        *sorted(
                            (
                                self._members[row].component,
                                self._members[other].component,
                            )
                        ),
                        similarity,
                    )

    def spanning_links(self) -> Iterator[Link]:
        """Yield a spanning forest with the same components as `all_links`, skipping already connected pairs."""
        component = np.array([member.component for member in self._members])
        for row, candidates in self._candidates():
            for other in candidates[component[candidates] != component[row]].tolist():
                if component[other] != component[row] and (
                    similarity := self._verify(row, other)
                ):
                    link = Link(
                        *sorted((int(component[row]), int(component[other]))),
                        similarity,
                    )
                    component[component == link.b] = link.a
                    yield link
