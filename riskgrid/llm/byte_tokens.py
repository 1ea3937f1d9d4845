"""Token ids of byte-level BPE tokenizer files, with a memory for words."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np

REMEMBERED = 1 << 17        # words whose ids a worker keeps: some 20 MB
# How byte-level vocabularies split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Encodes texts to little-endian 32-bit ids, as the ``tokenizers`` library does for ``path``.

    Words after single spaces never share a token with their neighbours, so
    each is encoded once and then looked up. Texts that hold special tokens go
    to the library itself.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.special = [t["content"] for t in spec["added_tokens"]]
        # Byte-level files write each byte as a printable character.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ranks = {bytes(byte[c] for c in piece): i for piece, i in spec["model"]["vocab"].items()
                 if piece not in self.special}
        self.bpe = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.words: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.special):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *words = text.split(" ")
        known, out = self.words, [self._ids(first)] if first else []
        if (not first and words) or first[-1:].isspace():
            return self._ids(text)
        for word in words:
            ids = known.get(word)
            if ids is None:
                # Next to other white space a space may join it: such a text is encoded as one.
                if not word or word[0].isspace() or word[-1].isspace():
                    return self._ids(text)
                ids = self._ids(" " + word)
                if len(known) < REMEMBERED and len(word) < 64:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)

    def _ids(self, text: str) -> bytes:
        return np.array(self.bpe.encode_ordinary(text), "<u4").tobytes()


@lru_cache(maxsize=2)
def tokenizer(path: str) -> ByteTokenizer:
    """One tokenizer per worker process, so its memory serves all its tasks."""
    return ByteTokenizer(path)
