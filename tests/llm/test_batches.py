"""Tests for the word splitting, memoization and rebatching helpers."""

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from changeflow.llm import batches
from changeflow.llm.batches import MemoizedFunction, Strings, Words, rebatch


@given(st.lists(st.none() | st.text("ab Z9é\u0301—😀日", max_size=8)))
@settings(deadline=None)
def test_words_are_runs_of_letters_within_one_text(texts):
    words = Words.of(Strings.of(pa.array(["cut off", *texts], pa.string())[1:]))
    decoded_words = [word.decode() for word in words.spellings.to_arrow().tolist()]
    actual = [
        decoded_words[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])
    ]
    assert actual == [regex.findall(r"[\p{L}\p{M}]+", text or "") for text in texts]


def test_memoized_function_recomputes_only_after_eviction(monkeypatch):
    monkeypatch.setattr(batches, "MEMO_BYTES", 50)
    computed = []

    def compute_lengths(strings: Strings) -> pa.Array:
        computed.extend(strings.to_arrow().tolist())
        return pa.array(strings.lengths)

    memoized = MemoizedFunction(compute_lengths)
    for batch in (["a", "bb", "a"], ["bb", "cccccc"], ["cccccc", "a"], []):
        assert memoized(Strings.of(pa.array(batch, pa.string()))).tolist() == list(
            map(len, batch)
        )
    assert computed == [b"a", b"bb", b"cccccc", b"cccccc"]


def test_rebatch_fills_to_size_limit_and_isolates_oversized_rows():
    input_batches = [
        pa.record_batch({"text": texts})
        for texts in (["a"], ["b", "c" * 9, "d"], ["e"])
    ]
    actual = [batch["text"].tolist() for batch in rebatch(input_batches, "text", 4)]
    assert actual == [["a", "b"], ["c" * 9], ["d", "e"]]
