"""SentencePiece ids against the library, on texts that are hard to cut."""

import os
import random

import pytest

from formwright.llm.sentencepieces import Agenda, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def processor():
    sentencepiece = pytest.importorskip("sentencepiece")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def odd_texts():
    draw = random.Random(2)
    signs = "ab the  ▁\t\n\x00é漢字語😀ñ<0x41><s></s>.,  ingtion"
    texts = ["".join(draw.choice(signs) for _ in range(draw.randint(0, 90))) for _ in range(3000)]
    return texts + ["", " ", "  ", "▁", "a" * 5000, " " * 60_000, "\n" * 60_000, "the" * 3000, "x " * 5000, "x  y   z" * 900]


def test_agenda_equals_library(processor):
    agenda = Agenda(processor, most=500)
    for text in odd_texts():
        assert list(memoryview(agenda.encode(text)).cast("i")) == processor.encode(text)


def test_library_corrects_what_it_cuts_otherwise(processor):
    class Other:
        """The same vocabulary, but a library that reads some words in another way."""

        def __getattr__(self, name):
            return getattr(processor, name)

        def encode(self, texts, num_threads=1):
            return [[5] if "river" in text else processor.encode(text) for text in texts]

    agenda = Agenda(Other())
    numbers = lambda ids: list(memoryview(ids).cast("i"))
    for _ in range(2):
        found = agenda.encode_checked(["the river", "the town", "a river" + "r" * 100])
        assert [numbers(ids) for ids in found] == [processor.encode("the") + [5], processor.encode("the town"),
                                                   processor.encode("a") + [5]]


def test_round_trip_in_spark(spark, processor):
    texts = odd_texts()[:400] + [None, "", " a ", "same", "same"]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, piece_ids string")
    rows = decode_pieces(encode_pieces(docs.withColumn("decoded", docs.doc_id))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["piece_ids"] == processor.encode(row["text"] or "")
        assert row["decoded"] == processor.decode(row["piece_ids"]) == (row["text"] or "").replace("▁", " ")


def test_empty_table(spark, processor):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert decode_pieces(encode_pieces(empty)).collect() == []


def test_null_and_empty_lists_decode_to_nothing(spark, processor):
    rows = spark.createDataFrame([(1, None), (2, []), (3, processor.encode("a river"))], "doc_id int, piece_ids array<long>")
    assert [r["decoded"] for r in decode_pieces(rows.coalesce(1)).collect()] == ["", "", "a river"]
