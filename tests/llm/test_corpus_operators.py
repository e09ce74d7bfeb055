"""Operators that compare or arrange the rows of a table, against brute force on made-up rows."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from formwright.llm.mixing import mix_sources, repeat_documents
from formwright.llm.near_duplicates import deal_blocks, deal_meetings, join_near_duplicates
from formwright.llm.packing import cut_lengths, pack_documents, place_runs
from formwright.llm.tokenizing import Encoder, load_ranks
from formwright.llm.topk import _meetings, search_top_k


def made_up_docs():
    """Random texts with copies, near copies, shared passages and odd rows."""
    pick = random.Random(5)
    text = lambda n: " ".join(f"w{pick.randrange(5000)}" for _ in range(n))
    texts = [text(pick.randrange(3, 160)) for _ in range(60)] + [None, "", "one two", "one two", "é" * 300, "ab" * 200]
    long, passage = text(150), text(60)
    for i in range(12):
        words = long.split()
        words[i * 7] = f"edit{i}"
        texts += [" ".join(words), f"{text(20)} {passage} {text(20)}"]
    texts += texts[:3]
    return list(enumerate(texts))


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_lose_no_link(spark):
    rows = made_up_docs()
    sets = {i: shingle_set(t) for i, t in rows}
    similar = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b)
    found = {r.doc_id: r for r in join_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i in sets:
        links = [j for j in sets if j != i and similar(sets[i], sets[j])]
        assert found[i].n_links == len(links)
        assert all(found[j].group_id == found[i].group_id for j in links)
        assert found[i].keeps == (found[i].group_id == i)
    assert join_near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_a_long_chain_of_candidates_is_compared_in_small_groups(spark):
    n = 3000
    classes = spark.createDataFrame([(i, i, 1, 100, [i, i + 1]) for i in range(n)],
                                    "class long, class_id long, copies long, size long, bands array<long>")
    parts = spark.createDataFrame([(i, 0) for i in range(n)], "node long, component long")
    rows = deal_meetings(deal_blocks(classes, parts)).collect()
    groups, places = {}, {}
    for row in rows:
        groups.setdefault(row.group, []).append(row)
        places.setdefault(row["class"], set()).add((row.first, row.second))
    assert len(rows) <= 3 * n and max(map(len, groups.values())) < n / 5
    assert all(places[i] & places[i + 1] for i in range(n - 1))


def test_near_duplicates_of_a_large_part_lose_no_link(spark):
    words = [f"w{i}" for i in range(300)]
    rows = [(i, " ".join(words[:i] + [f"edit{i}"] + words[i + 1:])) for i in range(200)]
    found = join_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.n_links, r.group_id) for r in found} == {(199, 0)}


def test_top_k_equals_brute_force(spark):
    pick = random.Random(6)
    rows = [(i, [pick.gauss(0, 0.2) for _ in range(8)]) for i in range(300)]
    rows += [(300 + i, rows[7][1]) for i in range(6)] + [(400, None), (401, [0.1, None] * 4), (402, [float("nan")] * 8)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [int(256 * x // 1) for x in v] for i, v in rows if i < 400}
    found = {}
    for r in search_top_k(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
    assert found == {q: sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
                     for q in whole if q % 50 == 0}


def test_every_pair_of_blocks_meets_once_in_one_of_many_tasks(spark):
    blocks = spark.createDataFrame([(bytes([i]), b"v", 1 + i % 2) for i in range(40)], "ids binary, vectors binary, width int")
    asked = spark.createDataFrame([(bytes([i]), b"q", 1) for i in range(30)], "query_ids binary, queries binary, width int")
    pairs = _meetings(blocks, asked).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.ids[0], r.query_ids[0]) for r in pairs) == [(i, j) for i in range(0, 40, 2) for j in range(30)]
    assert len({r.task for r in pairs}) > 5


def test_best_fit_uses_every_rank_once_and_fills_without_overlap():
    counts = {2048: 3, 1500: 7, 1024: 9, 600: 20, 548: 5, 3: 1000, 1: 11}
    taken = {}
    for length, first_rank, n, sequence, offset, each in place_runs(counts, 2048):
        for j in range(n):
            taken.setdefault(sequence + j // each, []).append((offset + j % each * length, length))
    assert sum(map(len, taken.values())) == sum(counts.values())
    for pieces in taken.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 2048
    assert cut_lengths(5000, 2048) == [904, 2048, 2048] and cut_lengths(2048, 2048) == [2048]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_packed_ids_are_the_tokenizers(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = [*made_up_docs()[:70], (900, "a  b\n\n c, d. <|endoftext|> it's\t x "), (901, "word, " * 3000)]
    packed = pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), with_ids=True).orderBy("doc_id", "piece")
    ids = {}
    for r in packed.collect():
        assert r.start == len(ids.setdefault(r.doc_id, [])) and r.length == len(r.ids)
        ids[r.doc_id] += r.ids
    assert ids == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows}


def test_mix_comes_near_its_targets(spark):
    pick = random.Random(7)
    rows = [(i, "w " * pick.randrange(1, 40), pick.choice(["a", "a", "a", "b", None])) for i in range(600)] + [(700, None, "a"), (701, "", "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs)
    again = mix_sources(docs.repartition(7))
    result = mixed.collect()
    assert len(result) == len(rows) and sorted(map(tuple, result), key=str) == sorted(map(tuple, again.collect()), key=str)
    total = sum(r.size for r in result)
    targets = {r.source: r.target for r in result}
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6
    for source, target in targets.items():
        own = [r for r in result if r.source == source]
        assert target <= 2 * sum(r.size for r in own) and max(r.copies for r in own) <= 2
        assert abs(sum(r.size * r.copies for r in own) - target) <= 20
    assert repeat_documents(docs, mixed).count() == sum(r.copies for r in result)


@pytest.mark.parametrize("text", [  # made-up texts with very long white space
    " " * 2_000_000, "\n" * 2_000_000 + "end", "a b" + " \n\t" * 40_000 + "word, and" + "\u00a0" * 20_000 + "<|endoftext|>" + " " * 30_000,
    "x" + "\n" * 20_000 + "\x1c" + " " * 20_000 + "<|endoftext|>y"])
def test_long_white_space_is_tokenized_like_any_other(text):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
    expected = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")).encode(text, add_special_tokens=False).ids
    ids = Encoder(load_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))).encode(text)
    assert list(memoryview(ids).cast("I")) == expected
