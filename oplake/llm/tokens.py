"""Byte-level BPE token ids, with a public vocabulary given as ranks."""
from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
REMEMBERED = 200_000
_SPACES = re.compile(r"\s | \s")
_WORD_START = re.compile(r"(?<=\S) (?=\S)")


class Encoder:
    """Encodes texts as 32-bit little-endian ids.

    A token never reaches over a single space before a word, so texts are cut there and the
    ids of recent words are remembered.
    """

    def __init__(self, ranks: bytes) -> None:
        pairs = (line.split() for line in ranks.splitlines() if line)
        self.bpe = tiktoken.Encoding("ranks", pat_str=SPLIT, special_tokens={},
                                     mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})
        self.size = self.bpe.max_token_value + 1
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        parts = _WORD_START.split(text) if _SPACES.search(text) else text.split(" ")
        known, out = self.known, []
        if len(known) > REMEMBERED:
            known.clear()
        for i, part in enumerate(parts):
            word = f" {part}" if i else part
            ids = known.get(word)
            if ids is None:
                ids = np.array(self.bpe.encode_ordinary(word), "<u4").tobytes()
                if len(word) < 64:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)

    def encode_marked(self, text: str) -> bytes:
        """Like ``encode``, but the end-of-text mark within a text becomes its own id, that after all ranks."""
        return np.array(self.size, "<u4").tobytes().join(map(self.encode, text.split(END_OF_TEXT)))

    def decode(self, ids: np.ndarray) -> str:
        return self.bpe.decode_bytes(ids.tolist()).decode()


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> Encoder:
    """The encoder of a vocabulary; built once per Python process."""
    return Encoder(ranks)
