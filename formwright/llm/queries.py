"""The corpus operators applied to whole tables of a folder: functions of ``(spark, folder)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formwright.llm.collocations import mine_collocations
from formwright.llm.mixing import mix_sources
from formwright.llm.near_duplicates import join_near_duplicates
from formwright.llm.packing import pack_documents
from formwright.llm.pages import extract_main_text
from formwright.llm.quality import judge_quality
from formwright.llm.sentencepieces import decode_pieces, encode_pieces
from formwright.llm.text import read_table
from formwright.llm.token_counts import count_tokens
from formwright.llm.topk import search_top_k
from formwright.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from formwright.llm.vector_codes import encode_vectors, fit_codebooks


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels no model may learn from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    return count_tokens(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_tokens")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its class of equal texts, its group of near copies and its number of links."""
    return join_near_duplicates(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = extract_main_text(read_table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, broken rules and verdict of every document."""
    rows = judge_quality(read_table(spark, folder, "documents"))
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return rows.select(*first, *[name for name in rows.columns if name not in first])


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of the labelled documents that are not held out."""
    labels = labels.where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return search_top_k(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, and the target of its source."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text that they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rows = decode_pieces(encode_pieces(docs).select("doc_id", "piece_ids"))
    ids = F.array_join(F.col("piece_ids").cast("array<string>"), ",")
    return rows.select("doc_id", F.size("piece_ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language that exceed chance most, among those that occur 100 times or more."""
    return mine_collocations(read_table(spark, folder, "documents").select("text", "lang"))


def code_columns(vectors: DataFrame, **options) -> DataFrame:
    """Codes of vectors in hex digits, their errors by vector and by label, and the codebooks' digest."""
    vectors = vectors.select("vec_id", "embedding", "label")
    books = fit_codebooks(vectors, **options)
    coded = encode_vectors(vectors, books).drop("embedding")
    by_label = coded.groupBy("label").agg(F.sum("error").alias("label_error"))
    digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    return coded.alias("v").join(by_label.alias("l"), F.col("v.label").eqNullSafe(F.col("l.label"))).select(
        "vec_id", F.array_join(digits, "").alias("code"), "error", "label_error",
        F.lit(books.digest()).alias("codebooks_sha256"))


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all vectors."""
    return code_columns(read_table(spark, folder, "embeddings"))
