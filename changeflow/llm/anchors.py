"""Split texts into passages so that identical windows always fall in passages with the same anchor.

A window's *anchor* is its minimizer (Roberts et al., 2004): the smallest hash among its k-grams,
the substrings of a fixed, shorter length. It depends only on the window's bytes. A *passage* is a
run of consecutive windows with the same anchor, so every window belongs to exactly one passage.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from changeflow.llm.batches import Strings, sliding_uint64, run_start_mask

PASSAGE_SCHEMA = "anchor bigint, doc_id bigint, start int, length int, recurs boolean"
MIN_WIDTH, MAX_WIDTH = 8, 1 << 14

# Number of windows hashed at a time, sized to fit the CPU cache. Also caps the passage length.
_CHUNK_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 16) - 1)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_passages(
    doc_ids: np.ndarray, texts: Strings, width: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into passages. ``recurs`` flags passages containing their anchor repeatedly."""
    chunks = [
        _find_chunk_passages(texts, pos, width)
        for pos in range(0, len(texts.data), _CHUNK_SIZE)
    ]
    if chunks:
        anchors, first_windows, last_windows, recurs = map(np.concatenate, zip(*chunks))
        text_indices = texts.owners(first_windows)
        yield pa.record_batch(
            {
                "anchor": anchors.view(np.int64),
                "doc_id": doc_ids[text_indices],
                "start": (first_windows - texts.offsets[text_indices]).astype(np.int32),
                "length": (last_windows - first_windows + width).astype(np.int32),
                "recurs": recurs,
            }
        )


def _find_chunk_passages(
    texts: Strings, offset: int, width: int
) -> tuple[np.ndarray, ...]:
    """Return the anchor, first and last window, and ``recurs`` flag of each passage in a chunk."""
    count = min(_CHUNK_SIZE, len(texts.data) - offset)
    data = texts.data[offset : offset + count + width - 1]
    hashes, minimizers = _compute_minimizers(
        np.pad(data, (0, count + width - 1 - len(data))), width
    )

    # Windows in a run share a minimizer, and either all fit in one text or all cross its boundary.
    is_run_start = run_start_mask(minimizers)
    bounds = texts.offsets[
        slice(*np.searchsorted(texts.offsets, [offset, offset + count + width]))
    ]
    split_points = np.concatenate([bounds, bounds - width + 1]) - offset
    is_run_start[split_points[(split_points >= 0) & (split_points < count)]] = True
    run_starts = np.flatnonzero(is_run_start)
    run_ends = np.append(run_starts[1:], count) - 1
    anchors = hashes[minimizers[run_starts] & _POSITION_MASK]
    text_indices = texts.owners(offset + run_starts)
    in_text = offset + run_starts + width <= texts.offsets[text_indices + 1]

    first = np.flatnonzero(run_start_mask(anchors, text_indices, in_text))
    last = np.append(first[1:], len(run_starts)) - 1
    first, last = first[in_text[first]], last[in_text[first]]
    return (
        anchors[first],
        offset + run_starts[first],
        offset + run_ends[last],
        last > first,
    )


def _compute_minimizers(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the k-gram hashes and each window's minimizer, with its position in the low bits.

    A k-gram is about a third of a window: long enough to be rare, short enough to be shared by
    many consecutive windows.
    """
    hashes = sliding_uint64(data)[: len(data) - 7] * _HASH_MULTIPLIER
    k = 8
    while 2 * k <= width // 3:
        left = hashes[:-k]
        hashes = ((left ^ left >> 29) + hashes[k:]) * _HASH_MULTIPLIER
        k = 2 * k
    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while step := min(span, width - k + 1 - span):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        span = span + step
    return hashes, minimizers
