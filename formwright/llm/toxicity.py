"""Toxicity scores: gradient-boosted trees over a few dense features, calibrated by isotonic regression.

The insults are not listed here.  They are learned from the labelled rows: words and word beginnings
that toxic documents use far more often than chance explains.  The other features are rates that
hardly depend on the language: insults near a second person, capitals, emphatic punctuation and
disguised spelling.  One pass over the words of a text finds them all.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwright.llm.text import extended, unit_hash
from formwright.session import reliable_checkpoint, ship_package

#: Second-person words of English, German, French and Spanish.
SECOND_PERSON = frozenset((
    "you your yours yourself du dich dir dein deine euch euer "
    "tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros"
).split())
#: Words on either side of an insult in which a second person counts.
NEAR = 5
WORD = re.compile(r"[^\W\d_]+")
#: Words with digits or signs between their letters.  The guards keep long runs linear.
DISGUISED = re.compile(r"(?<![^\W\d_])[^\W\d_]++[0-9@$!*]++[^\W\d_][\w@$!*]*+")
UNDISGUISE = str.maketrans("013457@$!", "oieastasi", "*")
#: Lengths of the word beginnings that may enter the lexicon, so that inflected insults count.
STEMS = (4, 5, 6)


class ToxicityModel(NamedTuple):
    """A fitted scorer.  Without trees every document gets the base rate."""

    words: list[str]
    stems: list[str]
    base_rate: float
    trees: GBTClassificationModel | None
    curve: IsotonicRegressionModel | None


class _Marks(dict):
    """What a word is, as bits: 1 insult, 2 insulting beginning, 4 second person, 8 in capitals.

    Words seen before are remembered, up to a bound on their number and length."""

    def __init__(self, words: list[str], stems: list[str]):
        self.words, self.stems = frozenset(words), frozenset(stems)

    def __missing__(self, word: str) -> int:
        small = word.lower()
        marks = (small in self.words) + 2 * any(small[:k] in self.stems for k in STEMS)
        marks += 4 * (small in SECOND_PERSON) + 8 * (len(word) > 1 and word.isupper())
        if len(word) <= 40:
            if len(self) >= 200_000:
                self.clear()
            self[word] = marks
        return marks


def describe(text: str, marks: _Marks) -> list[float]:
    """Number and share of insults, the same of insulting beginnings, then the rates of insults near a
    second person, capitals, emphasis and disguised words.  An empty text has zeros."""
    disguised = [word.lower().translate(UNDISGUISE) for word in DISGUISED.findall(text)]
    found = np.frombuffer(bytes(map(marks.__getitem__, WORD.findall(text) + disguised)), np.uint8)
    n = max(1, len(found))
    places = np.flatnonzero(found & 3)
    insults, stems = np.count_nonzero(found & 1), np.count_nonzero(found & 2)
    # Second persons among the first i words, so that a difference counts those in a window.
    persons = np.concatenate([[0], np.cumsum(found & 4 > 0)])
    near = persons[np.minimum(places + NEAR + 1, len(found))] > persons[np.maximum(places - NEAR, 0)]
    return [math.log1p(insults), insults / n, math.log1p(stems), stems / n, np.count_nonzero(near) / n,
            np.count_nonzero(found & 8) / n, (text.count("!") + text.count("?")) / max(1, len(text)), len(disguised) / n]


def _with_features(rows: DataFrame, text_col: str, words: list[str], stems: list[str]) -> DataFrame:
    """``row``, a struct of all columns, and ``features``, the vector of its text."""
    ship_package(rows.sparkSession)
    packed = rows.select(F.struct("*").alias("row"))
    place = rows.columns.index(text_col)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = _Marks(words, stems)
        for batch in batches:
            texts = batch.column(0).flatten()[place].cast(pa.string())
            found = [describe(text.as_py() or "", marks) for text in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.float64()))], names=["row", "found"])

    schema = extended(packed, "found array<double>")
    return packed.mapInArrow(read, schema).select("row", array_to_vector("found").alias("features"))


def _lexicon(rows: DataFrame, most_terms: int) -> tuple[list[str], list[str], float]:
    """Words and word beginnings that give away toxic documents; also the base rate.

    A term enters if its share of toxic documents is above the base rate by more than chance
    would do for any of all terms (a likelihood ratio against the number of terms)."""
    toxic, n = rows.agg(F.coalesce(F.sum("label"), F.lit(0.0)), F.count("*")).first()
    rate = toxic / n if n else 0.0
    if not 0 < rate < 1:
        return [], [], rate
    words = F.filter(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+")), lambda w: F.length(w) >= 4)
    terms = F.concat(
        F.transform(words, lambda w: F.concat(F.lit("="), w)),
        *[F.array_distinct(F.transform(words, lambda w, k=k: F.substring(w, 1, k))) for k in STEMS])
    counts = reliable_checkpoint(
        rows.select("label", F.explode(F.array_distinct(terms)).alias("term")).groupBy("term").agg(
            F.sum("label").alias("a"), F.count("*").alias("df")))
    share = F.col("a") / F.col("df")
    part = lambda p, q: F.when(p > 0, p * F.log(p / q)).otherwise(0.0)
    surprise = F.col("df") * (part(share, F.lit(rate)) + part(1 - share, F.lit(1 - rate)))
    found = counts.where(share > max(0.5, rate)).withColumn("surprise", surprise).where(
        F.col("surprise") > math.log(max(2, counts.count()))).orderBy(F.desc("surprise"), "term").limit(most_terms)
    picked = [row["term"] for row in found.select("term").collect()]
    return [t[1:] for t in picked if t[0] == "="], [t for t in picked if t[0] != "="], rate


def fit_toxicity(rows: DataFrame, most_rows: int = 10_000, most_terms: int = 300, seed: int = 11) -> ToxicityModel:
    """Learn from labelled documents: ``doc_id, text, toxic`` (1 or 0; other rows are left out).

    At most about ``most_rows`` labelled rows are used, drawn by a hash of their id.  The lexicon
    has at most ``most_terms`` entries.  A fifth of the rows calibrates the scores; neither the
    lexicon nor the trees see it.  If the rows hold one class only, the model gives every document the base rate."""
    labelled = rows.where(F.col("toxic").isin(0, 1))
    keep = min(1.0, most_rows / max(1, labelled.count()))
    drawn = reliable_checkpoint(labelled.where(unit_hash(F.col("doc_id"), seed=seed) <= keep).select(
        F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("double").alias("label"),
        (unit_hash(F.col("doc_id"), seed=seed + 1) < 0.2).alias("calibrates")))
    words, stems, rate = _lexicon(drawn.where(~F.col("calibrates")), most_terms)
    if not 0 < rate < 1:
        return ToxicityModel(words, stems, rate, None, None)
    vectors = reliable_checkpoint(_with_features(drawn, "text", words, stems).select(
        "row.label", "row.calibrates", "features").coalesce(2))
    trees = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, checkpointInterval=-1, seed=seed).fit(
        vectors.where(~F.col("calibrates")))
    held = trees.transform(vectors.where("calibrates")).select("label", _probability().alias("raw"))
    # One row of either kind at the ends keeps the curve defined and inside 0 to 1.
    ends = vectors.sparkSession.createDataFrame([(0.0, 0.0), (1.0, 1.0)], "label double, raw double")
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(held.union(ends))
    return ToxicityModel(words, stems, rate, trees, curve)


def _probability() -> Column:
    return F.get(vector_to_array(F.col("probability")), F.lit(1))


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1) to every row; null and empty texts are scored like any other.

    Only the text is read.  The rows keep all their columns, repeated rows included; a column
    named ``toxicity`` is replaced."""
    if model.trees is None:
        return docs.withColumn("toxicity", F.lit(float(model.base_rate)))
    vectors = _with_features(docs.drop("toxicity"), text_col, model.words, model.stems)
    scored = model.curve.transform(
        model.trees.transform(vectors).select("row", _probability().alias("raw")))
    return scored.select("row.*", F.least(F.greatest("score", F.lit(0.0)), F.lit(1.0)).alias("toxicity"))
