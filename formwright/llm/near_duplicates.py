"""Join documents whose sets of word shingles have a Jaccard similarity above a threshold.

1. Every document becomes a set of shingle hashes and a few band keys of its MinHash values.
   Documents with equal sets form a class; from here on a class counts once.
2. Classes that share a band key are candidates.  No pairs are written: each class is linked to
   the smallest one under its key, and the connected parts of that graph hold all candidate pairs.
3. Inside a part, classes are dealt to blocks.  Two blocks meet in one group, with those of their
   classes that share a band key with the other block.  There, MinHash values are compared a few at a time, and a pair is dropped once the posterior probability
   that it reaches the threshold is below a tolerance.  The pairs left are verified on the sets.
4. A group returns one row per class: how many documents it links to, and a neighbour that
   connects it.  So a block of n classes returns n rows, not n * n.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formwright.llm.components import connected_components
from formwright.llm.hashing import PrefixHash, min_hashes, mix, shingles
from formwright.session import reliable_checkpoint, ship_package

#: MinHash values of a band, and bands.  A pair at similarity 0.8 shares no band once in 300,000 times.
BAND, BANDS = 5, 32
#: MinHash values compared before the next decision, and in total.
STEP, MOST_HASHES = 16, 128
#: Classes of a block.  A part has up to ``FEW`` blocks of this size; past that, its blocks grow.
BLOCK, FEW = 64, 64
#: Most classes and most shingles that a block holds on average, so that two blocks fit in a task.
MOST_CLASSES, MOST_SHINGLES = 1024, 1 << 21


def least_matches(threshold: float, tolerance: float) -> list[int]:
    """Per decision, the fewest equal MinHash values with which a pair goes on.

    With a uniform prior, the chance of a similarity above the threshold after ``m`` of ``n`` equal
    values is that of at most ``m`` successes in ``n + 1`` tries at the threshold."""
    limits = []
    for n in range(STEP, MOST_HASHES + 1, STEP):
        chance, m = 0.0, -1
        while chance < tolerance:
            m += 1
            chance += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        limits.append(m)
    return limits


def likely_pairs(left: np.ndarray, right: np.ndarray, limits: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of MinHash rows that no decision drops."""
    equal = (left[:, None, :STEP] == right[None, :, :STEP]).sum(axis=2)
    a, b = np.nonzero(equal >= limits[0])
    matches = equal[a, b]
    for step, limit in enumerate(limits[1:], 1):
        some = slice(step * STEP, (step + 1) * STEP)
        matches = matches + (left[a, some] == right[b, some]).sum(axis=1)
        keep = matches >= limit
        a, b, matches = a[keep], b[keep], matches[keep]
    return a, b


def similar_pairs(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """Which of the index pairs reach the threshold, from the sets themselves."""
    sizes = np.array([len(s) for s in sets])
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    ends = np.cumsum(sizes)
    present, result = np.zeros(len(names), bool), np.zeros(len(left), bool)
    order = np.argsort(left, kind="stable")
    for run in np.split(order, np.flatnonzero(np.diff(left[order])) + 1) if len(order) else ():
        one = left[run[0]]
        own = flat[ends[one] - sizes[one]:ends[one]]
        present[own] = True
        for pair in run:
            other = right[pair]
            shared = np.count_nonzero(present[flat[ends[other] - sizes[other]:ends[other]]])
            result[pair] = shared >= threshold * (sizes[one] + sizes[other] - shared) - 1e-9
        present[own] = False
    return result


def _shingle_sets(docs: DataFrame, width: int, with_sets: bool) -> DataFrame:
    """``id, class``, the number of shingles, and either the band keys or the whole set of each document."""
    last = "shingles binary" if with_sets else "bands array<bigint>"
    weights = mix(np.arange(1, BAND + 1, dtype=np.uint64)) | np.uint64(1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = PrefixHash()
        for batch in batches:
            classes, sizes, values = [], [], []
            for text in batch.column(1):
                found = shingles(hashed.words(np.frombuffer(text.as_buffer() or b"", np.uint8)), width)
                classes.append(int((mix(found).sum() ^ np.uint64(len(found))).astype(np.int64)) if len(found) else None)
                sizes.append(len(found))
                if with_sets:
                    values.append(found.tobytes())
                elif len(found):
                    bands = min_hashes(found, BAND * BANDS).reshape(BANDS, BAND).astype(np.uint64) * weights
                    values.append(mix(bands.sum(axis=1) + np.arange(BANDS, dtype=np.uint64)).view(np.int64))
                else:
                    values.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(classes, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.array(values, pa.binary() if with_sets else pa.list_(pa.int64()))],
                names=["id", "class", "size", last.split()[0]])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(read, f"id {kind}, class bigint, size bigint, {last}")


def deal_blocks(classes: DataFrame, parts: DataFrame) -> DataFrame:
    """``part, class, class_id, copies, block, others``: each candidate class with its block, and the
    blocks of its part that hold a class with one of its band keys (its own block among them)."""
    dealt = parts.join(classes, F.col("node") == F.col("class"))
    sizes = dealt.groupBy("component").agg(F.ceil(F.greatest(
        F.least(F.count("*") / BLOCK, F.lit(FEW)), F.count("*") / MOST_CLASSES, F.sum("size") / MOST_SHINGLES)).cast("int").alias("blocks"))
    members = reliable_checkpoint(dealt.join(sizes, "component").select(
        F.col("component").alias("part"), "class", "class_id", "copies", "bands", "blocks",
        F.pmod(F.xxhash64("class"), "blocks").cast("int").alias("block")))
    keys = members.where("blocks > 1").select("class", "block", F.explode("bands").alias("band"))
    # The lists are bounded by the number of blocks, not by the classes that share a key.
    holders = keys.groupBy("band").agg(F.collect_set("block").alias("holders"))
    others = keys.join(holders, "band").groupBy("class").agg(
        F.array_distinct(F.flatten(F.collect_set("holders"))).alias("others"))
    return members.join(others, "class", "left").select(
        "part", "class", "class_id", "copies", "block", F.coalesce("others", F.array("block")).alias("others"))


def deal_meetings(members: DataFrame) -> DataFrame:
    """A row for each class and block that it meets, and the ``group`` in which the two blocks do.

    There is a group for every ``BLOCK`` rows, so a group holds few pairs of blocks whatever the size of a part."""
    groups = max(1, (members.agg(F.sum(F.size("others"))).first()[0] or 0) // BLOCK)
    met = members.withColumn("other", F.explode("others")).select(
        "part", "class", "copies", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    return met.withColumn("group", F.pmod(F.xxhash64("part", "first", "second"), F.lit(groups)))


def _compare_blocks(rows: pd.DataFrame, threshold: float, limits: list[int]) -> pd.DataFrame:
    """Links inside one group: a row per class with its linked documents and a connecting neighbour."""
    out = []
    for (_, first, second), group in rows.drop_duplicates(["part", "first", "second", "class"]).groupby(
            ["part", "first", "second"], sort=False):
        group = group.sort_values("class")
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        hashes = np.stack([min_hashes(s, MOST_HASHES) for s in sets])
        block, classes, copies = (group[c].to_numpy() for c in ("block", "class", "copies"))
        a, b = np.flatnonzero(block == first), np.flatnonzero(block == second)
        left, right = likely_pairs(hashes[a], hashes[b], limits)
        left, right = a[left], b[right]
        if first == second:
            left, right = left[left < right], right[left < right]
        linked = similar_pairs(sets, left, right, threshold)
        left, right = left[linked], right[linked]
        links = np.bincount(left, copies[right], len(group)) + np.bincount(right, copies[left], len(group))
        root = np.arange(len(group))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        for i, j in zip(left.tolist(), right.tolist()):
            i, j = find(i), find(j)
            root[max(i, j)] = min(i, j)
        out.append(pd.DataFrame({"class": classes, "links": links.astype(np.int64),
                                 "neighbour": classes[[find(i) for i in range(len(group))]]}))
    return pd.concat(out)


def join_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                         width: int = 5, tolerance: float = 1e-6) -> DataFrame:
    """``doc_id, class_id, n_links, group_id, keeps`` for every row.

    ``class_id`` names the documents with equal shingle sets, ``n_links`` counts the other documents
    whose similarity reaches the threshold, ``group_id`` names the documents that links connect, and
    ``keeps`` is true for one document of each group, the one with the smallest id.  Both names are
    the smallest id in them.  Texts with fewer words than a shingle are one shingle.  Null and blank
    texts have none: they link to nothing, are kept, and are named after themselves.  Rows that
    repeat an id and a text count as documents of their own, and share the fate of that id."""
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    banded = reliable_checkpoint(_shingle_sets(texts, width, with_sets=False))
    classes = reliable_checkpoint(banded.where("class is not null").groupBy("class").agg(
        F.min("id").alias("class_id"), F.count("*").alias("copies"), F.first("size").alias("size"), F.min_by("bands", "id").alias("bands")))

    keys = classes.select("class", F.explode("bands").alias("band"))
    shared = keys.groupBy("band").agg(F.min("class").alias("least"), F.count("*").alias("n")).where("n > 1")
    parts = reliable_checkpoint(connected_components(
        keys.join(shared, "band").select(F.col("class").alias("a"), F.col("least").alias("b"))))
    members = reliable_checkpoint(deal_blocks(classes, parts))

    wanted = texts.join(members.select(F.col("class_id").alias("id")), "id", "left_semi")
    sets = _shingle_sets(wanted, width, with_sets=True).select("class", "shingles")
    limits = least_matches(threshold, tolerance)
    found = reliable_checkpoint(deal_meetings(members).join(sets, "class").groupBy("group").applyInPandas(
        lambda rows: _compare_blocks(rows, threshold, limits), "class long, links long, neighbour long"))

    links = found.groupBy("class").agg(F.sum("links").alias("links"))
    joined = connected_components(found.select(F.col("class").alias("a"), F.col("neighbour").alias("b")))
    named = classes.select("class", "class_id", "copies").join(links, "class", "left").join(
        joined.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    smallest = named.groupBy("component").agg(F.min("class_id").alias("group_id"))
    verdicts = named.join(smallest, "component").select(
        "class", "class_id", "group_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return banded.select("id", "class").join(verdicts, "class", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("class_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("group_id", "id").alias("group_id"),
        F.coalesce(F.col("id") == F.col("group_id"), F.lit(True)).alias("keeps"))
