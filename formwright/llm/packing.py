"""Best-fit packing of tokenized documents into sequences of fixed length.

Supersteps go from the longest pieces to the shortest.  In each, the pieces of one length look for
the successor among the gaps, the smallest gap that holds them; pieces that want the same gap are
served by rank; the gaps shrink, and the next length follows.  A new sequence is opened only when
no gap is large enough.

Pieces of equal length are interchangeable, and there are no more lengths than tokens in a
sequence.  So the sorted order of pieces and gaps is kept as runs: a sweep moves whole runs, and
its cost does not grow with the corpus.  Spark tokenizes, counts lengths, ranks the pieces within
their length, and looks up each piece's place by its rank.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formwright.llm.tokenizing import Encoder, load_ranks
from formwright.session import reliable_checkpoint, ship_package

#: Pieces of one length are ranked in at least this many groups, and in more if there are many
#: pieces, so that no task ranks a whole length.
RANK_GROUPS = 256
#: About as many pieces of one length are ranked together at most.
RANK_ROWS = 1_000_000


def cut_lengths(n: int, size: int) -> list[int]:
    """Lengths of a document's pieces: all are full but the first, which has the remainder."""
    return [n % size] * (n % size > 0) + [size] * (n // size)


def token_pieces(docs: DataFrame, ranks_path: str | None = None, size: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Tokenize whole documents, end each with id 0 and cut those longer than ``size``.

    Returns ``doc_id, piece, start, length, ids_crc32`` and, if asked for, the ids themselves.
    A null or empty text is the single id 0.  ``ranks_path`` defaults to the byte-level rank file
    in the folder that TOKENIZER_DIR names; its content is sent to the executors once."""
    spark = docs.sparkSession
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(
        load_ranks(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("t"))
    fields = {"doc_id": rows.schema["doc_id"].dataType.simpleString(), "piece": "int", "start": "bigint",
              "length": "bigint", "ids_crc32": "bigint"} | ({"ids": "array<int>"} if with_ids else {})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(ranks.value)
        for batch in batches:
            origin, out = [], {name: [] for name in fields if name != "doc_id"}
            for row, text in enumerate(batch.column(1)):
                ids = memoryview(encoder.encode(text.as_py()) + bytes(4))
                start = 0
                for piece, length in enumerate(cut_lengths(len(ids) // 4, size)):
                    part = ids[4 * start:4 * (start + length)]
                    origin.append(row)
                    for name, value in (("piece", piece), ("start", start), ("length", length),
                                        ("ids_crc32", zlib.crc32(part))):
                        out[name].append(value)
                    if with_ids:
                        out["ids"].append(list(part.cast("I")))
                    start += length
            types = {"piece": pa.int32(), "ids": pa.list_(pa.int32())}
            columns = {"doc_id": batch.column(0).take(pa.array(origin, pa.int64()))}
            columns |= {name: pa.array(values, types.get(name, pa.int64())) for name, values in out.items()}
            yield pa.RecordBatch.from_pydict(columns)

    return rows.mapInArrow(cut, ", ".join(f"{name} {kind}" for name, kind in fields.items()))


def place_runs(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit places for ``counts[length]`` pieces of every length.

    Each returned run ``(length, first_rank, n, first_sequence, offset, each)`` says where the
    pieces ranked from ``first_rank`` go: the sequences from ``first_sequence`` on take ``each`` of
    them, side by side from ``offset``."""
    gaps: dict[int, list[tuple[int, int]]] = {}
    order: list[int] = []
    runs, opened = [], 0

    def leave(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(order, gap)
            gaps[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(order, length)
            if at < len(order):
                gap = order[at]
                first, free = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap]
                    order.pop(at)
            else:
                gap, first = size, opened
                free = -(-left // (size // length))
                opened += free
            each = gap // length
            n = min(left, free * each)
            full, rest = divmod(n, each)
            runs.append((length, rank, n, first, size - gap, each))
            leave(gap - each * length, first, full)
            leave(gap - rest * length, first + full, int(rest > 0))
            used = full + (rest > 0)
            leave(gap, first + used, free - used)
            rank, left = rank + n, left - n
    return runs


def pack_pieces(pieces: DataFrame, size: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the rows of ``token_pieces``.

    Sequences are filled without gaps from offset 0.  Pieces may repeat; each row gets a place of
    its own.  An empty table stays empty."""
    pieces = reliable_checkpoint(pieces)
    spark = pieces.sparkSession
    groups = max(RANK_GROUPS, -(-pieces.count() // RANK_ROWS))
    grouped = pieces.withColumn("__group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)).cast("int"))
    sizes = reliable_checkpoint(grouped.groupBy("length", "__group").agg(F.count("*").alias("n")))
    before = Window.partitionBy("length").orderBy("__group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "__group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("__before"))
    counts = {row["length"]: row["n"] for row in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.createDataFrame(
        place_runs(counts, size), "length long, first_rank long, n long, first_sequence long, offset long, each long")

    own = Window.partitionBy("length", "__group").orderBy("doc_id", "piece", "ids_crc32")
    ranked = grouped.withColumn("__row", F.row_number().over(own) - 1).join(offsets, ["length", "__group"])
    rank = F.col("__before") + F.col("__row")
    step = rank - F.col("r.first_rank")
    # The runs depend on the number of lengths only, never on the number of pieces.
    placed = ranked.alias("p").join(F.broadcast(runs.alias("r")), (F.col("p.length") == F.col("r.length")) & (
        rank >= F.col("r.first_rank")) & (rank < F.col("r.first_rank") + F.col("r.n")))
    return placed.select(
        *[F.col(f"p.{name}") for name in pieces.columns],
        (F.col("r.first_sequence") + F.floor(step / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("r.offset") + step % F.col("each") * F.col("p.length")).cast("long").alias("offset"))


def pack_documents(docs: DataFrame, size: int = 2048, **options) -> DataFrame:
    """Tokenize, cut and pack documents: ``token_pieces`` with a place for every piece."""
    return pack_pieces(token_pieces(docs, size=size, **options), size)
