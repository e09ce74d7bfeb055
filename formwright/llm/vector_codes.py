"""Short codes for vectors: each part of a vector becomes the number of the nearest codebook entry.

The codebooks are trained by Lloyd's method on whole numbers.  The parts of all vectors live with
their owners: blocks of one position, entry and salt, where the salt spreads an entry that many
parts are nearest to.  In every round the owners take the mean of their members as the new entry
and compare each member with the new codebook; only members that are nearer to another entry are
shuffled, to their new owner.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwright.llm.text import extended
from formwright.llm.topk import quantise
from formwright.session import release_staged, reliable_checkpoint, ship_package, staged_mark

#: Members of one position that share a salt, if all of them have the same nearest entry.
OWNED = 1 << 16
#: Members of one block.
BLOCK = 1 << 13
#: Larger components count as this, so that distances stay exact in 64 bits.
LARGEST = 1 << 27
MEMBERS = "position int, entry int, salt int, n long, total array<long>, members binary, moves boolean"
_ARROW = pa.schema([("position", pa.int32()), ("entry", pa.int32()), ("salt", pa.int32()), ("n", pa.int64()),
                    ("total", pa.list_(pa.int64())), ("members", pa.binary()), ("moves", pa.bool_())])


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part (the first of equals) and its squared distance, both exact."""
    top = max(int(np.abs(parts).max(initial=0)), int(np.abs(entries).max(initial=0)))
    # Floating-point products are faster, and exact while all sums stay below 2**53.
    kind = np.float64 if 4 * top * top * max(1, parts.shape[1]) < 1 << 53 else np.int64
    x, y = parts.astype(kind), entries.astype(kind)
    found = np.empty(len(parts), np.int64)
    for at in range(0, len(parts), BLOCK):
        found[at:at + BLOCK] = ((y * y).sum(axis=1) - 2 * (x[at:at + BLOCK] @ y.T)).argmin(axis=1)
    return found, ((parts - entries[found]) ** 2).sum(axis=1)


@dataclass
class Codebooks:
    """Entries of every position, as rows of whole numbers."""

    entries: list[np.ndarray]
    width: int

    @property
    def edges(self) -> list[int]:
        """Where the parts of a vector begin and end."""
        return part_edges(self.width, len(self.entries))

    def digest(self) -> str:
        """SHA-256 of all numbers by position, entry and place, in decimal and joined by commas."""
        numbers = ",".join(str(x) for some in self.entries for x in some.ravel().tolist())
        return hashlib.sha256(numbers.encode()).hexdigest()


def part_edges(width: int, parts: int) -> list[int]:
    return [width * i // parts for i in range(parts + 1)]


def _rows(values: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``width`` numbers, and those numbers."""
    lengths = np.array([len(v) if v.is_valid else -1 for v in values]) if values.null_count else np.diff(values.offsets.to_numpy())
    fit = np.flatnonzero(lengths == width)
    numbers = values.take(pa.array(fit)).flatten().to_numpy(zero_copy_only=False)
    return fit, np.clip(numbers, -LARGEST, LARGEST).reshape(len(fit), width)


def _blocks(position: int, salt: int, parts: np.ndarray, entry: np.ndarray, moves: np.ndarray) -> Iterator[dict]:
    """Members of equal entry and fate as rows of ``MEMBERS``."""
    order = np.lexsort((moves, entry))
    parts, entry, moves = parts[order], entry[order], moves[order]
    edges = np.append(np.flatnonzero(np.append(True, (entry[1:] != entry[:-1]) | (moves[1:] != moves[:-1]))), len(parts))
    for start, end in zip(edges, edges[1:]):
        yield {"position": position, "entry": int(entry[start]), "salt": salt, "n": int(end - start),
               "total": parts[start:end].sum(axis=0).tolist(), "members": parts[start:end].astype("<i4").tobytes(),
               "moves": bool(moves[start])}


def _settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the blocks that reached the same owner, which stand side by side, up to ``BLOCK`` members."""
    held: dict | None = None
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            row["moves"] = False
            same = held and all(held[k] == row[k] for k in ("position", "entry", "salt"))
            if same and held["n"] + row["n"] <= BLOCK:
                held["n"] += row["n"]
                held["total"] = [a + b for a, b in zip(held["total"], row["total"])]
                held["members"].append(row["members"])
                continue
            if held:
                out.append(held | {"members": b"".join(held["members"])})
            held = row | {"members": [row["members"]]}
        yield pa.RecordBatch.from_pylist(out, _ARROW)
    if held:
        yield pa.RecordBatch.from_pylist([held | {"members": b"".join(held["members"])}], _ARROW)


def fit_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, id_col: str = "vec_id",
                  vector_col: str = "embedding", scale: float = 1024.0) -> Codebooks:
    """Codebooks of ``floor(scale * x)`` for every part position.

    They start as the parts of the vectors with the smallest ids.  Each round moves every entry to
    the mean of the parts nearest to it, rounded down; an entry without parts stays.  Vectors that
    are null, or hold a null or non-finite component, take no part, nor do those whose width
    differs from that of the first vector.  Without vectors the codebooks are empty."""
    spark = vectors.sparkSession
    ship_package(spark)
    mark = staged_mark()
    numbers = vectors.select(F.col(id_col).alias("id"), quantise(F.col(vector_col), scale).alias("v")).where("v is not null")
    first = numbers.where("id is not null").orderBy("id", "v").limit(entries).collect()
    width = len(first[0]["v"]) if first else 0
    start = np.clip(np.array([row["v"] for row in first if len(row["v"]) == width], np.int64), -LARGEST, LARGEST)
    edges = part_edges(width, parts)
    books = [start[:, a:b].copy() for a, b in zip(edges, edges[1:])] if first else [np.zeros((0, 0), np.int64)] * parts
    if not width:
        return Codebooks(books, width)
    salts = 1 + numbers.count() // OWNED

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, some = _rows(batch.column(0), width)
            salt = int(np.abs(some[:1]).sum()) % salts
            yield pa.RecordBatch.from_pylist([
                block for p, (a, b) in enumerate(zip(edges, edges[1:])) for block in
                _blocks(p, salt, some[:, a:b], nearest(some[:, a:b], books[p])[0], np.ones(len(some), bool))], _ARROW)

    def compare(books: list[np.ndarray]):
        def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                out = []
                for row in batch.select(["position", "entry", "salt", "n", "members"]).to_pylist():
                    members = np.frombuffer(row["members"], "<i4").astype(np.int64).reshape(row["n"], -1)
                    entry, _ = nearest(members, books[row["position"]])
                    out += _blocks(row["position"], row["salt"], members, entry, entry != row["entry"])
                yield pa.RecordBatch.from_pylist(out, _ARROW)

        return step

    owner = ["position", "entry", "salt"]
    placed = reliable_checkpoint(numbers.select("v").mapInArrow(deal, MEMBERS))
    for turn in range(rounds):
        moved = placed.where("moves").repartition(*owner).sortWithinPartitions(*owner).mapInArrow(_settle, MEMBERS)
        residents = placed.where("not moves").unionByName(reliable_checkpoint(moved))
        sums = residents.select("position", "entry", "n", F.posexplode("total").alias("place", "x")).groupBy(
            "position", "entry", "place").agg(F.sum("x").alias("x"), F.sum("n").alias("n"))
        # One number for each component of the codebooks.
        for row in sums.collect():
            books[row["position"]][row["entry"], row["place"]] = row["x"] // row["n"]
        if turn < rounds - 1:
            placed = reliable_checkpoint(residents.mapInArrow(compare([book.copy() for book in books]), MEMBERS))
    release_staged(mark)
    return Codebooks(books, width)


def encode_vectors(vectors: DataFrame, books: Codebooks, vector_col: str = "embedding", scale: float = 1024.0,
                   code_col: str = "code", error_col: str = "error") -> DataFrame:
    """Add each vector's code (the nearest entry of every part) and its squared distance from it.

    All other columns stay; columns that bear the new names are replaced.  Rows whose vector is
    null or holds a null or non-finite component are dropped.  A vector of another width than the
    codebooks has no code and no distance.  Equal vectors have equal codes."""
    ship_package(vectors.sparkSession)
    rows = vectors.drop(code_col, error_col).withColumn("__numbers", quantise(F.col(vector_col), scale)).where(
        "__numbers is not null")
    schema = extended(rows.drop("__numbers"), f"`{code_col}` array<int>, `{error_col}` long")
    place, edges = rows.columns.index("__numbers"), books.edges

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fit, some = _rows(batch.column(place), books.width)
            codes, errors = np.full(len(batch), None, object), np.full(len(batch), None, object)
            if len(fit) and books.width:
                found = [nearest(some[:, a:b], book) for a, b, book in zip(edges, edges[1:], books.entries)]
                for row, code, error in zip(fit, np.stack([f[0] for f in found], axis=1).tolist(), sum(f[1] for f in found).tolist()):
                    codes[row], errors[row] = code, error
            columns = [c for i, c in enumerate(batch.columns) if i != place]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(codes, pa.list_(pa.int32())), pa.array(errors, pa.int64())],
                                             names=[f.name for f in schema])

    return rows.mapInArrow(encode, schema)
