"""Texts as flat byte arrays, for the vectorised steps that run inside tasks."""

import unicodedata
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

BATCH_BYTES = 4 << 20
MEMO_BYTES = 48 << 20


@dataclass(frozen=True)
class Strings:
    """Byte strings laid end to end: string ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, array: pa.Array) -> "Strings":
        """A view of an Arrow array of text or bytes, in which null is empty."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def owners(self, places: np.ndarray) -> np.ndarray:
        """Which string holds each of the given bytes."""
        return np.searchsorted(self.offsets, places, side="right") - 1

    def lower(self) -> "Strings":
        return Strings.of(pc.utf8_lower(self.to_arrow().cast(pa.large_string())))

    def have_letter(self) -> np.ndarray:
        found = pc.match_substring_regex(
            self.to_arrow().cast(pa.large_string()), r"\pL"
        )
        return found.to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class Words:
    """The runs of letters in some texts. ``bounds`` says where each text's words begin."""

    spellings: Strings
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Strings) -> "Words":
        letters = _letter_byte_mask(texts.data)
        starts, ends = find_marked_runs(letters, texts.offsets)
        spellings = Strings(texts.data[letters], lengths_to_offsets(ends - starts))
        return cls(spellings, starts, ends, np.searchsorted(starts, texts.offsets))


class MemoizedFunction:
    """Applies a costly function once per distinct string, remembering results between batches.

    When strings and results fill ``MEMO_BYTES``, the later half is forgotten: frequent strings tend
    to turn up first.
    """

    def __init__(self, compute: Callable[[Strings], pa.Array]):
        self._compute = compute
        self._known = pa.array([], pa.large_binary())
        self._results = compute(Strings.of(self._known))

    def __call__(self, strings: Strings) -> pa.Array:
        coded = pa.concat_arrays([self._known, strings.to_arrow()]).dictionary_encode()
        fresh = Strings.of(coded.dictionary[len(self._known) :])
        results = pa.concat_arrays([self._results, self._compute(fresh)])
        answer = results.take(coded.indices[len(self._known) :])
        is_full = coded.dictionary.nbytes + results.nbytes > MEMO_BYTES
        kept = len(results) // 2 if is_full else len(results)
        self._known, self._results = coded.dictionary[:kept], results[:kept]
        return answer


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where items of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``arange(start, start + length)`` for each pair, concatenated."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of the rows between consecutive bounds, which span all rows. An empty sum is zero."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    filled = bounds[1:] > bounds[:-1]
    sums[filled] = np.add.reduceat(values, bounds[:-1][filled])
    return sums


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """True at the first row and wherever a key differs from the row before."""
    opens = np.ones(len(keys[0]), bool)
    opens[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return opens


def find_marked_runs(
    marked: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of marked items that cross none of the bounds."""
    joined = np.zeros(len(marked) + 1, bool)
    joined[1:-1] = marked[1:] & marked[:-1]
    joined[bounds] = False
    return (
        np.flatnonzero(marked & ~joined[:-1]),
        np.flatnonzero(marked & ~joined[1:]) + 1,
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every place, the end included, the next eight bytes as a little-endian number."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut rows into stretches whose sizes sum to at most the limit. A larger row stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that hold up to ``limit`` bytes of a column, plus one per row."""
    rest = []
    for batch in batches:
        batch = pa.concat_batches([*rest, batch]) if rest else batch
        parts = [
            batch[part] for part in slices(Strings.of(batch[column]).lengths + 1, limit)
        ]
        yield from parts[:-1]
        rest = parts[-1:]
    yield from rest


def sanitized_text() -> Column:
    """The ``text`` column, with null as empty and broken UTF-8 as U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit("")))


def text_bytes() -> Column:
    """The bytes of the ``text`` column, with null as empty."""
    return coalesce(col("text").cast("string"), lit("")).cast("binary")


def apply_text_udf(
    text: Column,
    ddl: str,
    prepare: Callable[[], Callable[[Strings], pa.Array]],
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """One value per text. Each task calls ``prepare`` once, and its result on bounded batches."""

    @arrow_udf(ddl)
    def over_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = prepare()
        for batch in batches:
            for part in slices(Strings.of(batch).lengths, batch_bytes):
                yield compute(Strings.of(batch[part]))

    return over_texts(text)


def _letter_byte_mask(data: np.ndarray) -> np.ndarray:
    """Which bytes of valid UTF-8 belong to a letter or a combining mark."""
    letters = (data | 0x20) - np.uint8(ord("a")) < 26
    wide = np.flatnonzero(data >= 0x80)
    points = np.frombuffer(data[wide].tobytes().decode().encode("utf-32-le"), np.int32)
    seen = np.bincount(points)
    is_letter = np.zeros(len(seen), bool)
    is_letter[seen > 0] = [
        unicodedata.category(chr(p))[0] in "LM" for p in np.flatnonzero(seen)
    ]
    letters[wide] = np.repeat(
        is_letter[points], 2 + (points >= 0x800) + (points >= 0x10000)
    )
    return letters
