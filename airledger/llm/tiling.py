"""Running Karp-Rabin Greedy String Tiling (RKR-GST; Wise, 1993) for a pair of token sequences."""

import heapq
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from airledger.llm.anchors import find_equal_runs
from airledger.llm.hashing import karp_rabin, word_hashes


class Tile(NamedTuple):
    """A contiguous run of tokens shared by the pattern and the text."""

    pattern_start: int
    text_start: int
    length: int


class _MarkedSequence:
    """A token sequence with a mask of the tokens already covered by a tile."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.hashes = word_hashes(tokens)
        self.marked = np.zeros(len(tokens), bool)

    def unmarked_runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of all runs of ``length`` unmarked tokens."""
        marked_cumsum = np.concatenate(([0], self.marked.cumsum()))
        starts = np.flatnonzero(marked_cumsum[length:] == marked_cumsum[:-length])
        return starts, karp_rabin(self.hashes, length)[starts]


def find_greedy_tiles(
    pattern: list[bytes], text: list[bytes], min_match: int
) -> list[Tile]:
    """Find non-overlapping tiles of at least ``min_match`` tokens, greedily taking the longest remaining match.

    Ties are broken by earliest position in the pattern, then in the text. The search length starts high and is
    halved on each iteration, so long matches are marked before searching for shorter ones.
    """
    pattern_seq = _MarkedSequence(pattern)
    text_seq = _MarkedSequence(text)
    tiles = []
    search_length = max(min(len(pattern), len(text)), min_match)
    while True:
        tiles += _mark_longest_first(
            pattern_seq,
            text_seq,
            _find_maximal_matches(pattern_seq, text_seq, search_length),
            search_length,
        )
        if search_length == min_match or pattern_seq.marked.all():
            return tiles
        search_length = max(search_length // 2, min_match)


def _find_maximal_matches(
    pattern: _MarkedSequence, text: _MarkedSequence, search_length: int
) -> list[Tile]:
    """Find maximal matches of at least ``search_length`` unmarked tokens, verifying hash hits token by token."""

    def is_unmarked_match(pattern_pos: int, text_pos: int) -> bool:
        in_bounds = 0 <= pattern_pos < len(pattern.tokens) and 0 <= text_pos < len(
            text.tokens
        )
        is_equal = in_bounds and pattern.tokens[pattern_pos] == text.tokens[text_pos]
        return (
            is_equal and not pattern.marked[pattern_pos] and not text.marked[text_pos]
        )

    positions_by_hash = defaultdict(list)
    starts, pattern_hashes = pattern.unmarked_runs(search_length)
    for pattern_pos, run_hash in zip(starts.tolist(), pattern_hashes.tolist()):
        positions_by_hash[run_hash].append(pattern_pos)
    starts, text_hashes = text.unmarked_runs(search_length)
    in_pattern = np.isin(text_hashes, pattern_hashes)
    matches = []
    for text_pos, run_hash in zip(
        starts[in_pattern].tolist(), text_hashes[in_pattern].tolist()
    ):
        for pattern_pos in positions_by_hash[run_hash]:
            if not is_unmarked_match(pattern_pos - 1, text_pos - 1):
                length = 0
                while is_unmarked_match(pattern_pos + length, text_pos + length):
                    length += 1
                matches.append(Tile(pattern_pos, text_pos, length))
    return matches


def _mark_longest_first(
    pattern: _MarkedSequence,
    text: _MarkedSequence,
    matches: list[Tile],
    search_length: int,
) -> list[Tile]:
    """Mark matches as tiles, longest first. Unmarked parts of an occluded match are requeued as shorter matches."""
    heap = sorted(
        (-length, pattern_pos, text_pos) for pattern_pos, text_pos, length in matches
    )
    tiles = []
    while heap and (length := -heap[0][0]) >= search_length:
        _, pattern_pos, text_pos = heapq.heappop(heap)
        occluded = (
            pattern.marked[pattern_pos : pattern_pos + length]
            | text.marked[text_pos : text_pos + length]
        )
        if occluded.any():
            for first, stop in zip(
                *(bounds.tolist() for bounds in find_equal_runs(occluded))
            ):
                if not occluded[first]:
                    heapq.heappush(
                        heap, (first - stop, pattern_pos + first, text_pos + first)
                    )
        else:
            pattern.marked[pattern_pos : pattern_pos + length] = text.marked[
                text_pos : text_pos + length
            ] = True
            tiles.append(Tile(pattern_pos, text_pos, length))
    return tiles
