"""Greedy string tiling of two token sequences with Running Karp-Rabin matching (Wise, 1993)."""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np

from tillbook.llm.arrays import lengths_to_offsets, window_hashes


class Tile(NamedTuple):
    """A match of ``length`` tokens, with its start offsets in the item and the text."""

    item_start: int
    text_start: int
    length: int


class _TokenSequence:
    """A token sequence with a mask of the tokens not yet marked by a tile."""

    def __init__(self, tokens: np.ndarray):
        self.hashes = tokens.view(np.uint64)
        self.tokens = tokens.tolist()
        # The trailing sentinel stops a match at either end, since index -1 also points to it.
        self.free = [True] * len(tokens) + [False]

    def windows(self, length: int) -> Iterator[tuple[int, int]]:
        """Return the start and fingerprint of every unmarked window of ``length`` tokens."""
        unmarked_cumsum = lengths_to_offsets(np.array(self.free[:-1]))
        starts = np.flatnonzero(
            unmarked_cumsum[length:] - unmarked_cumsum[:-length] == length
        )
        return zip(starts.tolist(), window_hashes(self.hashes, length)[starts].tolist())


def find_greedy_tiles(
    item_tokens: np.ndarray, text_tokens: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly mark the longest match until none of at least ``min_match`` tokens remains.

    Tiles never overlap and may appear in any order. Ties are broken by the earliest position in
    the item, then in the text. Long matches are searched for first, which avoids enumerating the
    many short matches inside them.
    """
    item = _TokenSequence(item_tokens)
    text = _TokenSequence(text_tokens)
    tiles = []
    for search_length in (4 * min_match, 2 * min_match, min_match):
        heap = list(_find_maximal_matches(item, text, search_length))
        heapq.heapify(heap)
        while heap:
            neg_length, i, j = heapq.heappop(heap)
            length = -neg_length
            unmarked = [
                a and b
                for a, b in zip(item.free[i : i + length], text.free[j : j + length])
            ]
            if all(unmarked):
                item.free[i : i + length] = text.free[j : j + length] = [False] * length
                tiles.append(Tile(i, j, length))
                continue
            for is_unmarked, run in groupby(range(length), unmarked.__getitem__):
                offsets = list(run)
                if is_unmarked and len(offsets) >= search_length:
                    heapq.heappush(
                        heap, (-len(offsets), i + offsets[0], j + offsets[0])
                    )
    return tiles


def _find_maximal_matches(
    item: _TokenSequence, text: _TokenSequence, min_length: int
) -> Iterator[tuple[int, int, int]]:
    """Yield unmarked matches that cannot be extended, as (-length, item start, text start)."""

    def is_match(i: int, j: int) -> bool:
        return item.free[i] and text.free[j] and item.tokens[i] == text.tokens[j]

    starts_by_fingerprint = defaultdict(list)
    for i, fingerprint in item.windows(min_length):
        starts_by_fingerprint[fingerprint].append(i)
    for j, fingerprint in text.windows(min_length) if starts_by_fingerprint else ():
        for i in starts_by_fingerprint.get(fingerprint, ()):
            if not is_match(i - 1, j - 1):
                length = 0
                while is_match(i + length, j + length):
                    length += 1
                if length >= min_length:
                    yield -length, i, j
