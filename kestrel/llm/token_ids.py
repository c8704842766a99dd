"""Token ids of whole texts for the packing operators."""

from __future__ import annotations

import json
import os

import numpy as np
import tiktoken

from kestrel.llm.byte_pairs import PATTERN


Vocabulary = dict[bytes | str, int]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Token to id from a ``tokenizers`` file of a byte-level BPE, read on the driver.

    ``path`` defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names. Such files write every byte
    as one printable character: bytes that print stand for themselves, the
    others follow from code point 256 on. Tokens are bytes here, except special
    ones, which are text: where a text holds one's name, it becomes that token.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {t["content"]: t["id"] for t in stored.get("added_tokens", [])}
    prints = {b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b <= 255}
    hidden = [b for b in range(256) if b not in prints]
    byte_of = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(hidden)}
    return special | {bytes(byte_of[c] for c in t): i for t, i in stored["model"]["vocab"].items() if t not in special}


class Tokenizer:
    """Encodes whole texts and ends each with ``end_id``."""

    def __init__(self, vocabulary: Vocabulary, end_id: int):
        special = {t: i for t, i in vocabulary.items() if isinstance(t, str)}
        ranks = {t: i for t, i in vocabulary.items() if isinstance(t, bytes)}
        self.encoding = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.end_id = end_id

    def __call__(self, text: str | None) -> np.ndarray:
        return np.array([*self.encoding.encode(text or "", allowed_special="all"), self.end_id], np.int32)
