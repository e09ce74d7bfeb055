"""Exact top-k inner-product search over a bit-sliced index.

Vectors are held in blocks.  A block keeps, for each component, the high bits of its values as
bitmaps over the block's rows.  For a query the component bitmaps are added, times the query's
own bits, with bitmap arithmetic, which gives every row a coarse score in binary slices.  The rows
in question are found from the most significant slice downward, and those that the dropped low
bits leave open are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formwright.session import reliable_checkpoint, ship_package

#: High bits of a component that the index holds.
INDEX_BITS = 5
#: Queries whose bitmaps are added together; the bitmaps of so many stay in a core's cache.
TOGETHER = 64
#: Blocks of either kind that meet in one group, once there are groups for all tasks.
BLOCKS_TOGETHER = 8
PACKED = "ids binary, vectors binary, width int"


def quantise(vector: Column, scale: float = 256.0) -> Column:
    """Components as ``floor(scale * x)``; null for a vector with a null or non-finite component."""
    wide = F.transform(vector, lambda x: x.cast("double"))
    bad = F.exists(wide, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf"))))
    return F.when(~bad, F.transform(wide, lambda x: F.floor(x * F.lit(scale)).cast("long")))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every batch and vector width: ids and components as plain numbers."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        starts = batch.column(1).offsets.to_numpy()
        values = batch.column(1).values.to_numpy(zero_copy_only=False)
        widths = np.diff(starts)
        for width in np.unique(widths):
            rows = np.flatnonzero(widths == width)
            some = values[starts[rows][:, None] + np.arange(width)]
            yield pa.RecordBatch.from_pydict({
                "ids": pa.array([ids[rows].astype("<i8").tobytes()], pa.binary()),
                "vectors": pa.array([some.astype("<i8").tobytes()], pa.binary()),
                "width": pa.array([width], pa.int32())})


class SlicedBlock:
    """Bitmaps and exact values of one block of integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.exact = ids, vectors
        self.alike = int(np.unique(ids, return_counts=True)[1].max(initial=0))  # rows that share one id
        self.low = int(vectors.min(initial=0))
        span = int(vectors.max(initial=0)) - self.low
        self.dropped = max(0, span.bit_length() - INDEX_BITS)
        self.top = (1 << INDEX_BITS + self.dropped) - 1
        coarse = (vectors - self.low) >> self.dropped
        padded = np.zeros((-(-len(ids) // 64) * 64, vectors.shape[1]), np.uint8)
        padded[:len(ids)] = coarse
        across = np.ascontiguousarray(padded.T)
        bits = [np.packbits(across >> j & 1, axis=1, bitorder="little").view(np.uint64) for j in range(INDEX_BITS)]
        self.slices = np.stack(bits, axis=1)
        there = np.zeros(len(padded), np.uint8)
        there[:len(ids)] = 1
        self.there = np.packbits(there, bitorder="little").view(np.uint64)

    def scores(self, queries: np.ndarray) -> np.ndarray:
        """Slices of the coarse scores: ``result[j]`` has bit ``j`` of every query and row.

        Where a component of the query is negative the row's bits are flipped, so that all terms
        are positive; that shifts all scores of the query alike."""
        size = np.abs(queries)
        wide = INDEX_BITS + int(size.sum(axis=1).max(initial=0)).bit_length()
        total = np.zeros((wide, len(queries), self.slices.shape[2]), np.uint64)
        every = np.uint64(0xFFFFFFFFFFFFFFFF)
        for d in range(queries.shape[1]):
            flip = np.where(queries[:, d] < 0, every, np.uint64(0))[:, None]
            terms = [self.slices[d, j][None, :] ^ flip for j in range(INDEX_BITS)]
            for b in range(int(size[:, d].max(initial=0)).bit_length()):
                used = np.where(size[:, d] >> b & 1, every, np.uint64(0))[:, None]
                carry = np.uint64(0)
                for j, term in enumerate(terms):
                    one, two = total[b + j], term & used
                    either = one ^ two
                    total[b + j], carry = either ^ carry, one & two | carry & either
                for j in range(b + INDEX_BITS, wide):
                    total[j], carry = total[j] ^ carry, total[j] & carry
                    if not carry.any():
                        break
        return total

    def candidates(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Bitmap per query of all rows that may be among its ``k`` best of this block."""
        total = self.scores(queries)
        within = np.broadcast_to(self.there, total.shape[1:]).copy()
        sure, level = np.zeros_like(within), np.zeros(len(queries), object)
        for j in range(len(total) - 1, -1, -1):  # the k-th best coarse score, bit by bit
            upper = sure | within & total[j]
            enough = np.bitwise_count(upper).sum(axis=1) >= k
            within = np.where(enough[:, None], within & total[j], within & ~total[j])
            sure = np.where(enough[:, None], sure, upper)
            level += enough.astype(object) << j
        slack = np.abs(queries).sum(axis=1) * ((1 << self.dropped) - 1) >> self.dropped
        least = np.array([max(0, a - int(b)) for a, b in zip(level, slack)], object)
        above, equal = np.zeros_like(within), np.broadcast_to(self.there, within.shape).copy()
        for j in range(len(total) - 1, -1, -1):
            bit = np.array([-(a >> j & 1) & 0xFFFFFFFFFFFFFFFF for a in least], np.uint64)[:, None]
            above |= equal & total[j] & ~bit
            equal &= ~(total[j] ^ bit)
        return above | equal

    def best(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
        """``(query id, row id, score)`` of each query's ``k`` best rows other than itself."""
        for at in range(0, len(queries), TOGETHER):
            some = queries[at:at + TOGETHER]
            found = self.candidates(some, k + self.alike)  # a query's own rows may be among them
            for query_id, query, bitmap in zip(query_ids[at:at + TOGETHER], some, found):
                rows = np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
                rows = rows[self.ids[rows] != query_id]
                scores = self.exact[rows] @ query
                for i in np.lexsort((self.ids[rows], -scores))[:k]:
                    yield int(query_id), int(self.ids[rows[i]]), int(scores[i])


def _meetings(blocks: DataFrame, asked: DataFrame) -> DataFrame:
    """Every block of vectors beside every block of queries of the same width, spread over a grid.

    Vectors are dealt to its rows and queries to its columns.  Each block is sent to all groups of
    its row or column, so each pair meets once, in the group where both cross."""
    n_blocks, n_asked = max(1, blocks.count()), max(1, asked.count())
    slots = 2 * blocks.sparkSession.sparkContext.defaultParallelism
    down = max(min(n_blocks, slots), -(-n_blocks // BLOCKS_TOGETHER))
    across = max(min(n_asked, -(-slots // down)), -(-n_asked // BLOCKS_TOGETHER))
    deal = lambda name, n: F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # A stated number of partitions keeps adaptive execution from joining small groups into few tasks.
    spread = lambda rows: rows.repartition(2 * down * across, "down", "across", "width")
    vectors = spread(blocks.where("width > 0").withColumn("down", deal("ids", down)).withColumn("across", every(across)))
    queries = spread(asked.withColumn("across", deal("query_ids", across)).withColumn("down", every(down)))
    return vectors.hint("merge").join(queries, ["down", "across", "width"]).drop("down", "across")


def search_top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                 vector_col: str = "embedding", scale: float = 256.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product, for every query.

    Returns ``query_id, rank, vec_id, score``; equal scores go to the smaller id, and a query does
    not find rows with its own id.  Vectors are compared as integers ``floor(scale * x)``; those
    that are null, or hold a null or non-finite component, take no part, and neither do rows
    without an id.  Vectors are compared with queries of their own width.  Rows travel packed into
    blocks, and every block of queries meets every block of vectors once."""
    ship_package(vectors.sparkSession)

    def packed(rows: DataFrame) -> DataFrame:
        numbers = rows.select(F.col(id_col).cast("long").alias("id"), quantise(F.col(vector_col), scale).alias("v"))
        return reliable_checkpoint(numbers.where("id is not null and v is not null").mapInArrow(_pack, PACKED))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, block = None, None
        for batch in batches:
            for row in batch.to_pylist():
                unpack = lambda name: np.frombuffer(row[name], "<i8").reshape(-1, row["width"])
                if seen != row["ids"] or block.exact.shape[1] != row["width"]:
                    seen, block = row["ids"], SlicedBlock(np.frombuffer(row["ids"], "<i8"), unpack("vectors"))
                found = list(block.best(np.frombuffer(row["query_ids"], "<i8"), unpack("queries"), k))
                columns = zip(*found) if found else ([], [], [])
                yield pa.RecordBatch.from_pydict({
                    name: pa.array(values, pa.int64()) for name, values in zip(("query_id", "vec_id", "score"), columns)})

    asked = packed(queries).select(F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), "width")
    found = _meetings(packed(vectors), asked).mapInArrow(score, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
