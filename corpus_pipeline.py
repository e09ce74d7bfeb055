"""Training-data pipeline: from raw documents to packed token sequences.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame.  It is written as Parquet and
read again as the next stage's documents, so a stage that fails is repeated from the last table.
All stages but the last return the columns of the documents.  Once a stage's table is written, the
tables that led to it are deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formwright.llm.mixing import mix_sources, repeat_documents
from formwright.llm.near_duplicates import join_near_duplicates
from formwright.llm.packing import pack_documents
from formwright.llm.pii import detect_pii
from formwright.llm.queries import toxicity_model
from formwright.llm.text import read_table
from formwright.llm.toxicity import score_toxicity
from formwright.session import stage_and_release, staged_mark


def _set_aside(docs: DataFrame) -> DataFrame:
    """The texts, and all other columns packed into one, so that no new column can replace them."""
    return docs.select("text", F.struct(*[F.col(f"`{name}`") for name in docs.columns if name != "text"]).alias("document"))


def _restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` in their order, from rows that ``_set_aside`` packed."""
    return rows.select(*[F.col("text") if name == "text" else F.col("document")[name].alias(name) for name in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic, by a model of the labelled ones."""
    scored = score_toxicity(_set_aside(docs), toxicity_model(docs, read_table(spark, folder, "labels")))
    return _restored(scored.where("toxicity < 0.5"), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near copies."""
    dropped = join_near_duplicates(docs.select("doc_id", "text")).where("not keeps").select("doc_id")
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The same documents with personal data replaced by its kind."""
    masked = _restored(detect_pii(_set_aside(docs)).withColumn("text", F.col("pii_masked")), docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return repeat_documents(docs, mix_sources(docs)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents with their places in sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop near copies", drop_near_copies),
    ("mask personal data", mask_personal_data),
    ("mix sources", mix_by_source),
    ("pack sequences", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs, mark = read_table(spark, folder, "documents"), staged_mark()
    for _, stage in STAGES:
        docs = stage_and_release(stage(spark, docs, folder), mark)
    return docs
