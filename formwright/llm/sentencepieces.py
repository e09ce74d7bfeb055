"""Encoding and decoding with a merge-type SentencePiece vocabulary.

Every text is cut into symbols.  All pairs of neighbours that form a piece of the vocabulary stand
on an agenda in order of their score; the best pair becomes one symbol, its new neighbours join
the agenda, and so on until it is empty.  No piece crosses the start of a word, so each word is cut
once and its ids are kept.  The sentencepiece library encodes all new words of an Arrow batch for
comparison, and decodes.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwright.llm.text import extended
from formwright.session import ship_package

SPACE = "▁"
#: Characters of text that are encoded or decoded at a time, which bounds the memory for their ids.
TOGETHER = 1 << 20
#: Longest stretch of text whose ids are kept for the next time it occurs.
MOST_KEPT = 64
#: Up to this length a text's agenda is searched; longer ones are kept in a heap.
SHORT = 40


class Agenda(dict):
    """Piece ids of stretches of text (a word with all spaces before it but one), kept for the next time.

    Ids are held as the bytes of 32-bit numbers.  The memory for them is bounded: when ``most`` are known, all are forgotten."""

    def __init__(self, processor, most: int = 1_000_000):
        pieces = {processor.id_to_piece(i): i for i in range(processor.get_piece_size())
                  if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))}
        self._ids, self._most = pieces, most
        scores = {piece: processor.get_score(i) for piece, i in pieces.items()}
        places = {score: place for place, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self._never = len(places)
        self._ranks = {piece: places[score] for piece, score in scores.items()}
        self._parts: dict[str, bytes] = {}
        self._new: dict[str, bytes] = {}
        self._corrected: dict[str, bytes] = {}
        self._library = processor
        # Two characters that stand side by side in no piece never end up in one symbol.
        self._pairs = {piece[i:i + 2] for piece in pieces for i in range(len(piece) - 1)}
        self._bytes = [processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self._unknown = processor.unk_id()
        self._has_bytes = self._unknown not in self._bytes
        crosses = any(pair[0] != SPACE == pair[1] for pair in self._pairs)
        self._stretches = None if crosses else re.compile(" ( *[^ ]*)")

    def encode(self, text: str) -> bytes:
        """Ids of a whole text; an empty one has none."""
        if not text:
            return b""
        text = text.replace(SPACE, " ")
        if not self._stretches:
            return self[text]
        spread = text[0] == " " or "  " in text
        return b"".join(map(self.__getitem__, self._stretches.findall(" " + text) if spread else text.split(" ")))

    def encode_checked(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, after the library has encoded every stretch that is new in them.

        Where it cuts a stretch in another way (a vocabulary with a normalization of its own, say),
        its ids count from now on."""
        found = [self.encode(text) for text in texts]
        new, self._new = self._new, {}
        expected = self._library.encode(list(new), num_threads=1)
        wrong = {stretch: ids for (stretch, own), ids in zip(new.items(), (array("i", ids).tobytes() for ids in expected))
                 if own != ids and stretch}
        if wrong:
            self._corrected |= wrong
            self.update(wrong)
            found = [self.encode(text) for text in texts]
            self._new.clear()
        return found

    def __missing__(self, stretch: str) -> bytes:
        if stretch in self._corrected:
            return self._corrected[stretch]
        text, ids, start, pairs = SPACE + stretch.replace(" ", SPACE), b"", 0, self._pairs
        for end in [i for i in range(1, len(text)) if text[i - 1:i + 1] not in pairs] + [len(text)]:
            part = text[start:end]
            found = self._parts.get(part)
            if not found:
                found = self._merge(part)
                if len(part) <= MOST_KEPT:
                    self._parts[part] = found
            ids += found
            start = end
        if len(self) + len(self._parts) >= self._most:
            self.clear()
            self._parts.clear()
        if len(stretch) <= MOST_KEPT:
            self[stretch] = ids
        self._new[stretch] = ids
        return ids

    def _merge(self, text: str) -> bytes:
        """Ids of a text without a place where it could be cut."""
        symbols = self._merge_short(text) if len(text) <= SHORT else self._merge_long(text)
        ids = []
        for symbol in symbols:
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            elif self._has_bytes:
                ids += [self._bytes[b] for b in symbol.encode()]
            else:
                ids.append(self._unknown)
        return array("i", ids).tobytes()

    def _merge_short(self, text: str) -> list[str]:
        """With few pairs the agenda is a plain list by place; the leftmost of the best comes first."""
        rank_of, never = self._ranks.get, self._never
        symbols = list(text)
        agenda = [rank_of(text[i:i + 2], never) for i in range(len(text) - 1)]
        while agenda:
            best = min(agenda)
            if best == never:
                break
            i = agenda.index(best)
            symbols[i] += symbols[i + 1]
            del symbols[i + 1], agenda[i]
            if i < len(agenda):
                agenda[i] = rank_of(symbols[i] + symbols[i + 1], never)
            if i:
                agenda[i - 1] = rank_of(symbols[i - 1] + symbols[i], never)
        return symbols

    def _merge_long(self, text: str) -> Iterator[str]:
        """With many pairs the agenda is a heap of rank and place in one number."""
        n, rank_of, never = len(text), self._ranks.get, self._never
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))  # where symbols end, and the one before starts
        pairs = [rank_of(text[i:i + 2], never) for i in range(n - 1)] + [never]  # rank of the pair that starts here
        agenda = [rank << 32 | i for i, rank in enumerate(pairs) if rank < never]
        heapify(agenda)
        while agenda:
            entry = heappop(agenda)
            start = entry & 0xFFFFFFFF
            if pairs[start] != entry >> 32:
                continue  # one of the two has become part of another symbol
            middle = after[start]
            end = after[start] = after[middle]
            pairs[middle] = pairs[start] = never
            if end < n:
                before[end] = start
                pairs[start] = rank_of(text[start:after[end]], never)
            if before[start] >= 0:
                pairs[before[start]] = rank_of(text[before[start]:end], never)
            for place in (before[start], start):
                if place >= 0 and pairs[place] < never:
                    heappush(agenda, pairs[place] << 32 | place)
        start = 0
        while start < n:
            yield text[start:after[start]]
            start = after[start]


@lru_cache(maxsize=1)
def _codec(model: bytes):
    """The library's processor and the agenda, which a Python worker keeps for its next task."""
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=model)
    return processor, Agenda(processor)


def _model(rows: DataFrame, path: str | None):
    """The model file's bytes, sent to the executors once."""
    ship_package(rows.sparkSession)
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return rows.sparkSession.sparkContext.broadcast(file.read())


def _slices(batch: pa.RecordBatch, sizes: list[int]) -> Iterator[pa.RecordBatch]:
    """The batch in slices of rows whose sizes add up to about ``TOGETHER``."""
    start = total = 0
    for row, size in enumerate(sizes):
        total += size
        if total >= TOGETHER or row == len(sizes) - 1:
            yield batch.slice(start, row + 1 - start)
            start, total = row + 1, 0


def encode_pieces(docs: DataFrame, model_path: str | None = None, text_col: str = "text",
                  ids_col: str = "piece_ids") -> DataFrame:
    """Add the piece ids of each row's text, without begin and end ids; all other columns stay, one
    of the same name is replaced.

    A null or empty text has an empty list; equal rows are encoded alike.
    ``model_path`` defaults to the merge-type model in the folder that TOKENIZER_DIR names."""
    model = _model(docs, model_path)
    rows = docs.drop(ids_col)
    place = rows.columns.index(text_col)
    schema = extended(rows, f"`{ids_col}` array<int>")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, agenda = _codec(model.value)
        for batch in batches:
            for part in _slices(batch, [len(text.as_py() or "") for text in batch.column(place)]):
                found = agenda.encode_checked([text or "" for text in part.column(place).to_pylist()])
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], names=[f.name for f in schema])

    return rows.mapInArrow(encode, schema)


def decode_pieces(rows: DataFrame, model_path: str | None = None, ids_col: str = "piece_ids",
                  text_col: str = "decoded") -> DataFrame:
    """Add the text that each row's piece ids stand for; all other columns stay, one of the same
    name is replaced.  Null and empty lists give an empty text."""
    model = _model(rows, model_path)
    rows = rows.drop(text_col).withColumn(ids_col, F.col(ids_col).cast("array<int>"))
    place = rows.columns.index(ids_col)
    schema = extended(rows, f"`{text_col}` string")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor, _ = _codec(model.value)
        for batch in batches:
            for part in _slices(batch, [len(ids) if ids.is_valid else 0 for ids in batch.column(place)]):
                lists = part.column(place).fill_null([])
                numbers, ends = lists.flatten().to_numpy(zero_copy_only=False), np.cumsum([0, *map(len, lists)])
                texts = [processor.decode(numbers[a:b].tolist()) if a < b else "" for a, b in zip(ends, ends[1:])]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 names=[f.name for f in schema])

    return rows.mapInArrow(decode, schema)
