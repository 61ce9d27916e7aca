"""Count byte-pair encoding (BPE) tokens without materializing them."""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from changeflow.llm.batches import (
    MemoizedFunction,
    Strings,
    apply_text_udf,
    sum_segments,
    sanitized_text,
)
from changeflow.llm.vocabularies import (
    BYTE_BPE_FILE,
    Chunker,
    is_plain_byte_bpe,
    read_vocabulary,
)


def count_tokens(docs: DataFrame, tokenizer: str = BYTE_BPE_FILE) -> DataFrame:
    """Add ``n_tokens``, the token count under a byte-level BPE tokenizer (a ``.json`` file).

    An added token inside a text counts as one token; no special tokens are prepended or appended.
    Null and empty texts have zero tokens, and long texts are not truncated. Rows are processed
    independently, without a shuffle, so ids and duplicate rows do not affect the result.
    """
    tokenizer_json = read_vocabulary(tokenizer)
    config = json.loads(tokenizer_json)
    if not is_plain_byte_bpe(config):
        raise ValueError(f"{tokenizer} is not a plain byte-level BPE tokenizer")
    merges = config["model"]["merges"]
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in merges)
    ranks = {tuple(pair): rank for rank, pair in enumerate(pairs)}
    added_tokens = sorted(
        (token["content"] for token in config["added_tokens"]), key=len
    )
    added_token_pattern = re.compile(
        "|".join(map(re.escape, reversed(added_tokens))) or "(?!)"
    )
    chunker = Chunker.for_tokenizer(tokenizer_json)

    def build_counter():
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

        def count_chunk(chunk: bytes) -> int:
            parts = added_token_pattern.split(chunk.decode())
            count = len(parts) - 1
            for part in parts:
                for symbols, _ in pre_tokenize(part):
                    count += len(symbols) - count_merges(symbols, ranks)
            return count

        count_cached = MemoizedFunction(
            lambda misses: pa.array(
                map(count_chunk, misses.to_arrow().tolist()), pa.int64()
            )
        )

        def count_batch(texts: Strings) -> pa.Array:
            chunks, bounds = chunker(texts)
            return pa.array(sum_segments(count_cached(chunks).to_numpy(), bounds))

        return count_batch

    return docs.withColumn(
        "n_tokens", apply_text_udf(sanitized_text(), "bigint", build_counter)
    )


def count_merges(word: str, ranks: dict[tuple[str, str], int]) -> int:
    """Count the BPE merges applied to a word, starting from one symbol per character.

    Symbols form a doubly linked list, and adjacent pairs are kept in a min-heap ordered by rank,
    then position. Stale entries are skipped when popped (lazy deletion), so ``n`` symbols take
    ``O(n log n)`` time.
    """
    get_rank = ranks.get
    heap = [
        (rank, i)
        for i, rank in enumerate(map(get_rank, pairwise(word)))
        if rank is not None
    ]
    heapify(heap)
    # The empty string is a sentinel for both ends of the list, at index -1 and index len(word).
    symbols = [*word, ""]
    next_index = list(range(1, len(symbols) + 1))
    prev_index = list(range(-1, len(word)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        predecessor = prev_index[left]
        successor = next_index[right]
        next_index[left], prev_index[successor] = successor, left
        n_merges += 1
        if (rank := get_rank((symbols[predecessor], merged))) is not None:
            heappush(heap, (rank, predecessor))
        if (rank := get_rank((merged, symbols[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_merges
