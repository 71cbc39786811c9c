"""Byte-level BPE token ids from a tokenizer JSON file."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import tiktoken

#: How byte-level BPE vocabularies of this family cut text before merging.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_char() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves, the others as characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=2)
def load_encoding(tokenizer_file: str) -> tiktoken.Encoding:
    """The file's vocabulary as a fast encoder; strings of special tokens in a text are ordinary text."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"] for t in spec["added_tokens"]}
    byte_of = _byte_of_char()
    ranks = {bytes(byte_of[c] for c in t): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding(tokenizer_file, pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})


def document_ids(encoding: tiktoken.Encoding, text: str | None, end_id: int, dtype: str = "<u4") -> np.ndarray:
    """Token ids of a text (null counts as empty), then end_id."""
    ids = encoding.encode_ordinary(text or "")
    ids.append(end_id)
    return np.array(ids, dtype=dtype)
