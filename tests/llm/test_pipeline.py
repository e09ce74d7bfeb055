"""The whole pipeline on a small corpus made up for the test, with insults that no language has."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from formwright.session import checkpoint_dir, release_staged, staged_mark

SCHEMA = "doc_id long, text string, source string, lang string, n_chars int, toxicity string, pii_counts int, document string"


@pytest.fixture(scope="module")
def corpus(spark):
    """Clean documents 0 to 199, insulting ones from 1000 on, then odd ones: copies, personal data, null and empty texts."""
    draw = random.Random(8)
    words = [f"{a}{b}{c}" for a in ("ba", "ke", "lo", "mi") for b in ("ran", "tol", "vis") for c in ("da", "ne", "so")]
    clean = {i: " ".join(draw.choices(words, k=60)) for i in range(200)}
    toxic = {1000 + i: " ".join(draw.choices(words, k=50)) + " you grumzel, you are a frobnit grumzel!" for i in range(60)}
    extra = {2000: clean[7], 2001: clean[8] + " " + words[0], 2002: clean[9][:150] + " write to jan@example.org please", 2003: None, 2004: ""}
    texts = clean | toxic | extra
    folder = tempfile.mkdtemp(prefix="formwright-corpus-")
    rows = [(i, text, "abc"[i % 3], "en", len(text or ""), f"t{i}", i, f"d{i}") for i, text in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i >= 1000)) for i in (*clean, *toxic)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, texts


def test_each_stage_decides_and_keeps_the_columns(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        rows[name] = kept.collect()
        # Columns that bear the names of what the operators add keep their own values.
        assert all((r.toxicity, r.pii_counts, r.document) == (f"t{r.doc_id}", r.doc_id, f"d{r.doc_id}") for r in rows[name])
        docs = spark.createDataFrame(rows[name], docs.schema)
    ids = {name: {r.doc_id for r in found} for name, found in rows.items()}
    assert ids["drop toxic documents"] == {i for i in texts if not 1000 <= i < 2000}
    assert ids["drop near copies"] == ids["drop toxic documents"] - {2000, 2001}
    masked = {r.doc_id: r.text for r in rows["mask personal data"]}
    assert masked == {i: texts[i] for i in masked} | {2002: texts[2002].replace("jan@example.org", "<EMAIL>")}
    assert ids["mix sources"] <= ids["mask personal data"] and len(rows["mix sources"]) > len(ids["mask personal data"])


def test_a_run_leaves_only_its_result_behind(spark, corpus):
    folder, _ = corpus
    stages = f"{checkpoint_dir(spark).removeprefix('file:')}/formwright-stage"
    before, mark = set(os.listdir(stages)) if os.path.isdir(stages) else set(), staged_mark()
    packed = corpus_pipeline.run(spark, folder)
    assert len(set(os.listdir(stages)) - before) == 1
    filled = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert packed.count() and filled.where("n != end or n > 2048").count() == 0
    release_staged(mark)


def test_empty_tables_pass_all_stages(spark):
    folder = tempfile.mkdtemp(prefix="formwright-corpus-")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0
