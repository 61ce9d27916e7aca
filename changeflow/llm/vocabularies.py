"""Load pretrained tokenizer files and split texts at boundaries that preserve tokenization."""

import base64
import json
import os
import string
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from changeflow.llm.batches import Strings

BYTE_BPE_FILE = "byte_bpe_50k.json"
MULTILINGUAL_PIECES_FILE = "byte_bpe_multi_50k.tiktoken"

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xA0, 0xC2)


def read_vocabulary(path: str) -> str:
    """Read a tokenizer file as text, resolving relative paths against ``TOKENIZER_DIR``.

    Files are read on the driver and shipped with the job, so executors need no local copy.
    """
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_text(encoding="utf-8")


def read_pieces(path: str) -> list[bytes]:
    """Read the pieces from a ``.tiktoken`` file, which has one base64 piece and rank per line."""
    return [
        base64.b64decode(line.split()[0]) for line in read_vocabulary(path).splitlines()
    ]


def is_plain_byte_bpe(config: dict) -> bool:
    """Return whether a tokenizer only matches added tokens, splits words and applies byte BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(map(model.get, _MODEL_OPTIONS))
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        )
    )


@dataclass(frozen=True)
class Chunker:
    """Splits texts into chunks that tokenize identically in isolation and in context.

    Chunks repeat far more often than whole texts, so their encodings can be cached. A byte-level
    tokenizer always ends a word where whitespace begins and where ASCII punctuation follows a
    letter or digit; ``token_bytes`` maps each of its token ids to a byte length. For any other
    tokenizer, each text is a single chunk.
    """

    may_cut_between: np.ndarray
    token_bytes: np.ndarray

    @classmethod
    def for_tokenizer(cls, tokenizer_json: str) -> "Chunker":
        config = json.loads(tokenizer_json)
        can_split = np.zeros((256, 256), bool)
        if not is_plain_byte_bpe(config):
            return cls(can_split.ravel(), np.zeros(0, np.int32))
        can_split[ord("!") :, list(string.whitespace.encode())] = True
        alphanumeric = (string.ascii_letters + string.digits).encode()
        can_split[np.ix_(list(alphanumeric), list(string.punctuation.encode()))] = True
        lengths = {
            token_id: len(token) for token, token_id in config["model"]["vocab"].items()
        }
        for token in config["added_tokens"]:
            content = token["content"].encode()
            lengths[token["id"]] = len(content)
            for pair in pairwise(content):
                can_split[pair] = False
        return cls(
            can_split.ravel(),
            np.bincount(list(lengths), list(lengths.values())).astype(np.int32),
        )

    def __call__(self, texts: Strings) -> tuple[Strings, np.ndarray]:
        """Return the chunks and the chunk indices that delimit each text."""
        is_boundary = self._cuts(texts.data)
        is_boundary[texts.offsets] = True
        offsets = np.flatnonzero(is_boundary)
        return Strings(texts.data, offsets), np.searchsorted(offsets, texts.offsets)

    def joined(self, chunks: Strings) -> Strings:
        """Concatenate adjacent chunks wherever the boundary between them is a safe split point."""
        return Strings(
            chunks.data, chunks.offsets[~self._cuts(chunks.data)[chunks.offsets]]
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self.may_cut_between[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
        is_boundary[after_multibyte] = ~np.isin(
            data[after_multibyte - 2], _MULTIBYTE_SPACE_BYTES
        )
        return is_boundary
