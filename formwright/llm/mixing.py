"""Mix sources to target weights by weighted random sampling without replacement.

Every document draws the key ``1 - u ** (1 / weight)`` with ``u`` uniform and its quality as the
weight; the smallest keys of a source form a sample in which better documents are likelier
(Efraimidis and Spirakis).  A source whose target exceeds its size is first taken whole, as often
as it fits; the rest of the target is filled in key order, by a prefix sum over document sizes.

Only the key at which a source reaches its target matters, so no source is ever sorted whole:
sizes are summed per slice of the key range, and just the slice that the target falls into is
ranked row by row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from formwright.llm.text import unit_hash, word_count
from formwright.session import reliable_checkpoint

#: Slices of the key range.
SLICES = 4096
#: The lowest quality weight that ``letter_share`` gives.
LEAST_WEIGHT = 0.25


def letter_share(text: Column) -> Column:
    """Quality weight from 0.25 to 1: the share of a text's characters that are letters or spaces."""
    other = F.length(F.regexp_replace(text, r"[\p{L}\s]+", ""))
    return F.coalesce(F.greatest(F.lit(LEAST_WEIGHT), 1.0 - other / F.nullif(F.length(text), F.lit(0))), F.lit(LEAST_WEIGHT))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """Give each source its target in words.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  Weights are dealt to the
    sources in code-point order, null last, repeating.  Together the sources get ``share`` times
    all words.  A target above ``most_epochs`` times its source's size is cut to that, and the
    excess goes to the others by weight: every source gets its weight times one common level, or
    its limit where that is lower.  The table has a row per source, so one task orders it."""
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    limit = F.col("source_size") * F.lit(float(most_epochs))
    rows = sizes.withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), place))
    rows = rows.withColumn("limit", limit).withColumn("full_at", F.col("limit") / F.col("weight"))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    cut_before = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    rows = rows.withColumn(
        "level", (F.sum("source_size").over(everything) * F.lit(float(share)) - cut_before) / weight_left)
    common = F.max(F.when(F.col("full_at") > F.col("level"), F.col("level"))).over(everything)
    target = F.least("limit", F.coalesce(common * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_size", target.alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most_epochs: float = 2.0,
                seed: int = 17, quality=letter_share) -> DataFrame:
    """Decide how often the mix takes each document.

    Returns ``doc_id, source, size, draw, source_size, target, copies``, one row per input row.
    ``quality`` turns the text column into a positive weight.  The result depends on the rows
    alone, so reruns agree.  A null text has size 0 and a null source is a source of its own.
    Empty documents share their neighbours' fate and cost nothing.  The document at which a
    source reaches its target is taken if more than half of it fits.  Rows that repeat an id
    together with its text have equal keys and are taken together.  No row, no result row."""
    text, source = F.col(text_col).cast("string"), F.col(source_col).cast("string")
    drawn = reliable_checkpoint(docs.select(
        F.col(id_col).alias("doc_id"), source.alias("source"), word_count(text).alias("size"),
        (1.0 - F.pow(unit_hash(F.col(id_col), F.when(F.col(id_col).isNull(), text), seed=seed),
                     1.0 / quality(text))).alias("draw")))
    cutoffs = reliable_checkpoint(_cutoffs(drawn, weights, share, most_epochs)).alias("c")
    taken_last = F.coalesce((F.col("draw") <= F.col("c.last_draw")).cast("int"), F.lit(0))
    return drawn.alias("d").join(cutoffs, F.col("d.source").eqNullSafe(F.col("c.source")), "left").select(
        "d.doc_id", "d.source", "size", "draw", "source_size", "target",
        (F.col("epochs") + taken_last).alias("copies"))


def _cutoffs(drawn: DataFrame, weights: Sequence[float], share: float, most_epochs: float) -> DataFrame:
    """Per source: size, target, complete epochs, and the last key taken in the unfinished epoch."""
    # Low weights crowd their keys near 1.  The power spreads them, so that with weights from
    # LEAST_WEIGHT to 1 a slice holds at most 4 / SLICES of a source's documents.
    part = F.least(F.floor((1.0 - F.pow(1.0 - F.col("draw"), F.lit(LEAST_WEIGHT))) * SLICES), F.lit(SLICES - 1)).cast("int")
    slices = reliable_checkpoint(
        drawn.groupBy("source", part.alias("slice")).agg(F.sum("size").alias("words"), F.max("draw").alias("top")))
    sizes = slices.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, share, most_epochs)
    epochs = F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0)).cast("int")
    targets = reliable_checkpoint(targets.withColumn("epochs", epochs).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size")))

    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    along = Window.partitionBy("s.source").orderBy("slice").rowsBetween(Window.unboundedPreceding, 0)
    filled = slices.alias("s").join(targets.alias("t"), same("s", "t")).select(
        "s.source", "slice", "top", "words", "rest", F.sum("words").over(along).alias("sum"))
    whole = filled.where(F.col("sum") <= F.col("rest")).groupBy("source").agg(F.max("top").alias("last_draw"))
    split = filled.where((F.col("sum") > F.col("rest")) & (F.col("sum") - F.col("words") <= F.col("rest"))).select(
        "source", "slice", (F.col("rest") - F.col("sum") + F.col("words")).alias("room"))

    ranked = Window.partitionBy("d.source").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    inside = drawn.alias("d").join(
        reliable_checkpoint(split).alias("b"), same("d", "b") & (part == F.col("b.slice"))).select(
        "d.source", "draw", "size", "room", F.sum("size").over(ranked).alias("sum"))
    partly = inside.where(F.col("sum") - F.col("size") / 2 <= F.col("room")).groupBy("source").agg(
        F.max("draw").alias("last_draw"))
    last = whole.union(partly).groupBy("source").agg(F.max("last_draw").alias("last_draw"))
    return targets.alias("t").join(last.alias("l"), same("t", "l"), "left").select(
        "t.source", "source_size", "target", "epochs", "last_draw")


def repeat_documents(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The mixed corpus itself: each document as often as the mix takes it, with its own columns.

    ``mixed`` is what ``mix_sources`` returned for ``docs``; documents are told apart by their
    id, and rows that share an id share the largest of its decisions."""
    copies = mixed.groupBy("doc_id").agg(F.max("copies").alias("copies")).where("copies > 0").select(
        F.col("doc_id").alias("__id"), F.expr("sequence(1, copies)").alias("__copies"))
    joined = docs.join(copies, docs[id_col].eqNullSafe(copies["__id"]))
    return joined.withColumn("__copy", F.explode("__copies")).drop("__id", "__copies", "__copy")
