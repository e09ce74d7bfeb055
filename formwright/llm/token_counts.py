"""Token counts under a unigram model, computed once per shared word beginning.

A word is cut into the pieces whose scores sum highest.  The forward pass that finds them reads a
word from left to right, so words with the same beginning share its scores.  New words are put in
order, which walks their trie branch by branch: only the scores along the current branch are held,
and the token count at the end of each word is kept for its next occurrence.

The pieces come from a public tokenizer's vocabulary.  It lists them by rank and gives no
probabilities, so Zipf's law stands in for them: a piece's probability falls as its rank grows.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from formwright.llm.text import extended
from formwright.session import ship_package

#: Marks the start of a word in the vocabulary.
START = "▁"
#: Words longer than this are counted each time and not kept.
LONG_WORD = 256


def load_pieces(path: str) -> dict[str, float]:
    """Pieces of a sentencepiece model with a log probability by Zipf's law; control pieces are left out."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    usable = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scale = math.log(len(usable) + 1)
    return {model.id_to_piece(i): -math.log((rank + 1) * scale) for rank, i in enumerate(usable)}


class TokenCounter:
    """Token counts of words.  At most ``most_words`` counts are kept at a time."""

    def __init__(self, pieces: dict[str, float], most_words: int = 1_000_000):
        self._root: dict = {}
        for piece, score in pieces.items():
            node = self._root
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = score
        self._per_byte = min(pieces.values(), default=0.0) - 10.0
        self._first = self._step((0.0, 0, ()), START)
        self._counts: dict[str, int] = {}
        self._most = most_words

    def _step(self, state: tuple, char: str) -> tuple:
        """Forward scores after one more character: best score, its token count, and the pieces
        still open, each with the score and count where it starts.  A character that no piece
        covers costs a token for each of its bytes."""
        score, count, still_open = state
        n_bytes = len(char.encode("utf-8", "surrogatepass"))
        best, tokens, following = score + self._per_byte * n_bytes, count + n_bytes, []
        for begun, before, node in (*still_open, (score, count, self._root)):
            node = node.get(char)
            if node:
                following.append((begun, before, node))
                if "" in node and begun + node[""] > best:
                    best, tokens = begun + node[""], before + 1
        return best, tokens, following

    def _learn(self, words: Iterable[str]) -> None:
        branch, previous = [self._first], ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del branch[shared + 1:]
            for char in word[shared:]:
                branch.append(self._step(branch[-1], char))
            self._counts[word], previous = branch[-1][1], word

    def _count_long(self, word: str) -> int:
        state = self._first
        for char in word:
            state = self._step(state, char)
        return state[1]

    def count(self, texts: list[str]) -> list[tuple[int, int]]:
        """Words and tokens of each text; white space separates words and has no tokens of its own."""
        split = [text.split() for text in texts]
        new = {word for words in split for word in words if len(word) <= LONG_WORD}
        if len(self._counts) + len(new) > self._most:
            self._counts.clear()
        self._learn(new.difference(self._counts))
        known = self._counts
        return [(len(words), sum(known[w] if w in known else self._count_long(w) for w in words)) for words in split]


def count_tokens(docs: DataFrame, pieces_path: str | None = None, text_col: str = "text") -> DataFrame:
    """Add ``n_words`` and ``n_tokens`` to every row; columns of these names are replaced.

    A null or empty text has none.  ``pieces_path`` defaults to the sentencepiece model in the
    folder that TOKENIZER_DIR names."""
    spark = docs.sparkSession
    ship_package(spark)
    pieces = spark.sparkContext.broadcast(
        load_pieces(pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    rows = docs.drop("n_words", "n_tokens")
    place = rows.columns.index(text_col)
    schema = extended(rows, "n_words bigint, n_tokens bigint")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(pieces.value)
        for batch in batches:
            found = counter.count([text or "" for text in batch.column(place).to_pylist()])
            columns = [pa.array(values, pa.int64()) for values in zip(*found)] or [pa.array([], pa.int64())] * 2
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[f.name for f in schema])

    return rows.mapInArrow(count, schema)
