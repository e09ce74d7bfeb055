"""Byte-level BPE token ids for whole texts, from the rank file of a public tokenizer."""

from __future__ import annotations

import re
from array import array

#: How byte-level BPE cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space too long for the pattern, which looks back over all of it.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")
END_OF_TEXT = "<|endoftext|>"


def load_ranks(path: str) -> dict[bytes, int]:
    """Read a rank file: a base64 token and its id on each line."""
    import base64

    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder(dict):
    """Token ids of texts, as the bytes of little-endian unsigned 32-bit numbers.

    A word together with the space before it is always cut off by the pattern, so its ids do not
    depend on its neighbours and are kept for the next time.  The memory for them is bounded:
    when ``most_words`` are known, all are forgotten."""

    def __init__(self, ranks: dict[bytes, int], most_words: int = 500_000):
        import tiktoken

        core = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks,
                                 special_tokens={END_OF_TEXT: len(ranks)})
        self._core, self._most = core, most_words
        self._marks = {mark: self._ids(mark) for mark in ",."}

    def _ids(self, text: str) -> bytes:
        parts, start = [], 0
        for m in LONG_SPACE.finditer(text):
            # The pattern leaves the last sign of white space to the word that follows.
            end = m.end() - (m.end() < len(text) and not text.startswith(END_OF_TEXT, m.end()))
            parts += [self._ids_between(text[start:m.start()]), array("I", self._core._encode_single_piece(text[m.start():end])).tobytes()]
            start = end
        return b"".join([*parts, self._ids_between(text[start:])])

    def _ids_between(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            ids = self._core.encode(text, allowed_special="all")
        else:
            ids = self._core.encode_ordinary(text)
        return array("I", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if word[-1:] in self._marks and word[:-1].isalpha():
            ids = self[word[:-1]] + self._marks[word[-1]]
        else:
            ids = self._ids(" " + word)
        if len(self) >= self._most:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; texts with runs of white space are encoded in one go."""
        first, *words = text.split(" ")
        if "" in words or any(map(str.isspace, (w[:1] for w in words))):
            return self._ids(text)
        return self._ids(first) + b"".join(map(self.__getitem__, words))
