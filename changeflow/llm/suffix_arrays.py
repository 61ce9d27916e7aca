"""Suffix array construction for one shard of passages, and merging of sorted window runs."""

from dataclasses import dataclass

import numpy as np

from changeflow.llm.batches import Strings, sliding_uint64, run_start_mask, ranges

# Two ranks and a position are packed into one 64-bit sort key, which limits the shard size.
_POSITION_BITS = 21
MAX_SHARD_BYTES = 1 << _POSITION_BITS
_LANE = 32


@dataclass(frozen=True)
class SuffixArray:
    """A generalized suffix array over a set of passages, in lexicographic byte order.

    In ``text`` each passage is followed by a unique terminator, which sorts before every byte and
    matches nothing. ``room`` is the number of bytes remaining from each position to its terminator.
    ``order`` holds the positions sorted by suffix, and ``rank`` is its inverse permutation.
    """

    text: Strings
    room: np.ndarray
    order: np.ndarray
    rank: np.ndarray

    @classmethod
    def of(cls, passages: Strings) -> "SuffixArray":
        """Build by prefix doubling (Larsson and Sadakane, "Faster suffix sorting", 2007).

        Suffixes that share their first ``depth`` bytes form a group, ranked by its first slot.
        Each pass sorts the suffixes in every group by the rank ``depth`` bytes ahead. Singleton
        groups are fully sorted and are skipped in later passes.
        """
        offsets = passages.offsets + np.arange(len(passages) + 1)
        text = Strings(np.insert(passages.data, passages.offsets[1:], 0), offsets)
        if len(text.data) > MAX_SHARD_BYTES:
            raise ValueError(f"a shard holds at most {MAX_SHARD_BYTES} bytes")
        slots = suffixes = np.arange(len(text.data))
        remaining = np.repeat(offsets[1:] - 1, text.lengths) - slots
        rank = np.empty(len(slots), np.int32)
        keys, depth, last_symbol_mask = _pack_leading_symbols(text.data, remaining)
        while len(slots):
            keys <<= _POSITION_BITS
            keys |= suffixes
            keys.sort()
            suffixes = keys & MAX_SHARD_BYTES - 1
            keys >>= _POSITION_BITS
            is_group_start = run_start_mask(keys)
            if last_symbol_mask:
                is_group_start |= keys & last_symbol_mask == 0
            group_ranks = np.maximum.accumulate(slots * is_group_start)
            rank[suffixes] = group_ranks
            unsorted = ~(is_group_start & np.append(is_group_start[1:], True))
            slots = slots[unsorted]
            suffixes = suffixes[unsorted]
            keys = group_ranks[unsorted] << _POSITION_BITS | rank[depth:].take(suffixes)
            depth, last_symbol_mask = 2 * depth, 0
        order = np.empty(len(rank), np.int64)
        order[rank] = np.arange(len(rank))
        return cls(text, remaining, order, rank)

    def common_prefixes(self, width: int) -> np.ndarray:
        """Return each suffix's longest common prefix (LCP) length with its sorted predecessor.

        Lengths are indexed by position, capped at ``width`` and computed only where at least
        ``width`` bytes remain. Uses Kasai et al. (2001), vectorized over many short lanes of
        positions. Advancing one position shortens a match by at most one byte, so each comparison
        resumes where the previous one stopped.
        """
        words = sliding_uint64(self.text.data)
        lcp = np.zeros(len(self.room), np.int32)
        lanes = np.maximum((self.text.lengths - 1 - width) // _LANE + 1, 0)
        pos = np.repeat(self.text.offsets[:-1], lanes) + _LANE * ranges(
            0 * lanes, lanes
        )
        length = np.zeros(len(pos), np.int64)
        for _ in range(_LANE):
            predecessor = self.order[self.rank[pos] - 1]
            limit = np.minimum(self.room[predecessor], width)
            matched_bytes = _common_prefix_lengths(
                words, pos + length, predecessor + length, 1
            )
            length += matched_bytes
            active = np.flatnonzero((matched_bytes == 8) & (length < limit))
            left = pos[active] + length[active]
            right = predecessor[active] + length[active]
            length[active] += _common_prefix_lengths(words, left, right, width // 8 + 1)
            lcp[pos] = length = np.minimum(length, limit)
            can_advance = self.room[pos] > width
            pos = pos[can_advance] + 1
            length = np.maximum(length[can_advance] - 1, 0)
        return lcp

    def first_occurrences(self, width: int) -> np.ndarray:
        """Return the first position of each distinct ``width``-byte substring, in byte order."""
        starts = self.order[(self.room >= width)[self.order]]
        is_new_window = self.common_prefixes(width)[starts] < width
        return np.minimum.reduceat(starts, np.flatnonzero(is_new_window))


def window_record_dtype(width: int) -> np.dtype:
    """Return the record dtype for a ``width``-byte window, its document id and start offset."""
    return np.dtype([("window", f"S{width}"), ("doc_id", "<i8"), ("start", "<i4")])


def merge_windows(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge two sorted runs of distinct windows by binary search into the longer run.

    A window present in both keeps its earliest occurrence. Returns the merged run and the
    duplicate occurrences that were dropped.
    """
    short, long = sorted((left, right), key=len)
    indices = np.searchsorted(long["window"], short["window"])
    found = long["window"][np.minimum(indices, len(long) - 1)] == short["window"]
    in_short = short[found]
    in_long = long[indices[found]]
    same_document = in_short["doc_id"] == in_long["doc_id"]
    is_earlier = np.where(
        same_document,
        in_short["start"] < in_long["start"],
        in_short["doc_id"] < in_long["doc_id"],
    )
    long = long.copy()
    long[indices[found][is_earlier]] = in_short[is_earlier]
    duplicates = np.concatenate([in_short[~is_earlier], in_long[is_earlier]])
    return np.insert(long, indices[~found], short[~found]), duplicates


def _common_prefix_lengths(
    words: np.ndarray, left: np.ndarray, right: np.ndarray, n_words: int
) -> np.ndarray:
    """Return the common prefix length in bytes per position pair, up to ``8 * n_words``."""
    offsets = 8 * np.arange(n_words)
    left, right = (
        words[np.minimum(pos[:, None] + offsets, len(words) - 1)]
        for pos in (left, right)
    )
    diff_bits = left ^ right
    equal_bytes = np.bitwise_count(~diff_bits & diff_bits - 1) >> 3
    return np.where(equal_bytes < 8, offsets + equal_bytes, 8 * n_words).min(axis=1)


def _pack_leading_symbols(
    data: np.ndarray, remaining: np.ndarray
) -> tuple[np.ndarray, int, int]:
    """Pack each suffix's leading symbols into an integer sort key.

    Returns the keys, the number of symbols per key and the bit mask of the last symbol. Byte values
    are densely encoded from 1 so that more fit in a key. All symbols from a terminator onward are
    0, so identical suffixes are ordered by position.
    """
    codes = np.cumsum(np.bincount(data, minlength=256) > 0)
    symbol_bits = max(int(codes[-1]).bit_length(), 1)
    depth = 2 * _POSITION_BITS // symbol_bits
    symbols = np.concatenate([codes[data], np.zeros(depth, np.int64)])
    keys = np.zeros(len(data), np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= symbols[offset : offset + len(data)]
    short_suffixes = np.flatnonzero(remaining < depth)
    keys[short_suffixes] &= -1 << (depth - remaining[short_suffixes]) * symbol_bits
    return keys, depth, (1 << symbol_bits) - 1
