"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top 4 bits of a word select how many ids are packed into the other 60. To keep an outlier from
increasing its neighbours' bit width, ids of ``ESCAPE`` or more are written as ``ESCAPE``, with the
excess stored in a second stream. Ids are encoded in blocks that are word-aligned in both streams.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Ids per word and bits per id, indexed by selector.
COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

ESCAPE = (1 << 15) - 1
BLOCK_IDS = 1024


@dataclass(frozen=True)
class PackedIds:
    """Simple-8b encoded token ids with a block index for random access.

    Row ``b`` of ``offsets`` holds the number of ids, words and escape words before block ``b``.
    The last row holds the totals.
    """

    offsets: np.ndarray
    words: np.ndarray
    escapes: np.ndarray

    @classmethod
    def encode(cls, ids: np.ndarray, block_size: int = BLOCK_IDS) -> "PackedIds":
        """Pack unsigned 32-bit ids."""
        bounds = np.append(np.arange(0, len(ids), block_size), len(ids))
        escaped = np.flatnonzero(ids >= ESCAPE)
        words, word_bounds = _pack(np.minimum(ids, ESCAPE), bounds)
        escapes, escape_bounds = _pack(
            ids[escaped] - ESCAPE, np.searchsorted(escaped, bounds)
        )
        return cls(
            np.column_stack([bounds, word_bounds, escape_bounds]), words, escapes
        )

    @classmethod
    def join(cls, parts: Sequence["PackedIds"]) -> "PackedIds":
        sizes = np.vstack(
            [[0, 0, 0], *(np.diff(part.offsets, axis=0) for part in parts)]
        )
        words = np.concatenate([part.words for part in parts])
        return cls(
            sizes.cumsum(axis=0),
            words,
            np.concatenate([part.escapes for part in parts]),
        )

    def __len__(self) -> int:
        return int(self.offsets[-1, 0])

    def decode(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, unpacking only the blocks that contain them."""
        first = self.offsets[
            np.searchsorted(self.offsets[:, 0], start, side="right") - 1
        ]
        last = self.offsets[np.searchsorted(self.offsets[:, 0], stop)]
        ids = _unpack(self.words[first[1] : last[1]])
        ids[ids == ESCAPE] += _unpack(self.escapes[first[2] : last[2]])
        return ids[start - first[0] : stop - first[0]]


def _pack(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pack blocks of values, returning the words and the block boundaries as word offsets."""
    starts, selectors = _choose_words(values, bounds)
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        offsets = starts[word_idx]
        payload = words[word_idx]
        for slot in range(COUNTS[selector] if WIDTHS[selector] else 0):
            payload |= (
                values[offsets + slot].astype(np.uint64) << slot * WIDTHS[selector]
            )
        words[word_idx] = payload
    return words, np.searchsorted(starts, bounds)


def _choose_words(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start index and densest valid selector, vectorized across blocks."""
    counts = np.array(COUNTS)
    selector_by_count = np.searchsorted(-counts, -np.arange(COUNTS[0] + 1))
    selectors = _densest_selectors(values)
    is_start = np.zeros(len(values), bool)
    pos, ends = bounds[:-1], bounds[1:]
    while (active := pos < ends).any():
        pos, ends = pos[active], ends[active]
        selected = np.maximum(
            selectors[pos], selector_by_count[np.minimum(ends - pos, COUNTS[0])]
        )
        selectors[pos], is_start[pos] = selected, True
        pos = pos + counts[selected]
    starts = np.flatnonzero(is_start)
    return starts, selectors[starts]


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each start position, the selector that packs the most values into one word."""
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    rolling_max = np.concatenate([values, np.zeros(COUNTS[0], values.dtype)])
    for selector in reversed(range(len(COUNTS) - 1)):
        count_delta = COUNTS[selector] - COUNTS[selector + 1]
        rolling_max = np.maximum(rolling_max[:-count_delta], rolling_max[count_delta:])
        fits = rolling_max[: len(values)] < 1 << WIDTHS[selector]
        if not fits.any():
            break
        selectors -= fits
    return selectors


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> 60).astype(np.uint8)
    counts = np.array(COUNTS)[selectors]
    starts = counts.cumsum() - counts
    values = np.zeros(counts.sum(), "<u4")
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_idx = np.flatnonzero(selectors == selector)
        width = WIDTHS[selector]
        offsets = starts[word_idx]
        payload = words[word_idx]
        for slot in range(COUNTS[selector] if width else 0):
            values[offsets + slot] = payload >> slot * width & (1 << width) - 1
    return values
