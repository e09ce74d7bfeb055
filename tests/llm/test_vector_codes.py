"""Vector codes against Lloyd's method written out plainly."""

import hashlib
import math
import random

import numpy as np
import pytest

from formwright.llm import vector_codes
from formwright.llm.queries import code_columns
from formwright.llm.vector_codes import encode_vectors, fit_codebooks, nearest

SCHEMA = "vec_id long, embedding array<float>, label int, error string"


def plain_codes(rows, entries=256, rounds=4, parts=4):
    """``{vec_id: (code, error)}`` and the digest of the codebooks, one number at a time."""
    kept = sorted((i, [math.floor(1024 * x) for x in v]) for i, v, *_ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    codes, numbers = {i: "" for i, _ in kept}, []
    errors = dict.fromkeys(codes, 0)
    for p in range(parts):
        pieces = [(i, v[p * width:(p + 1) * width]) for i, v in kept]
        book = [list(piece) for _, piece in pieces[:entries]]

        def best(piece):
            return min((sum((a - b) ** 2 for a, b in zip(piece, entry)), k) for k, entry in enumerate(book))

        for _ in range(rounds):
            members = {}
            for _, piece in pieces:
                members.setdefault(best(piece)[1], []).append(piece)
            for k, some in members.items():
                book[k] = [sum(column) // len(some) for column in zip(*some)]
        for i, piece in pieces:
            error, k = best(piece)
            codes[i] += f"{k:02x}"
            errors[i] += error
        numbers += [str(x) for entry in book for x in entry]
    return {i: (codes[i], errors[i]) for i in codes}, hashlib.sha256(",".join(numbers).encode()).hexdigest()


def made_up_vectors(n):
    draw = random.Random(3)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = []
    for i in range(n):
        centre = centres[0] if i % 3 else draw.choice(centres)  # most vectors lie around one point
        spread = 0.0 if i % 7 == 0 else 0.3
        vector = [float(np.float32(x + draw.gauss(0, 1) * spread)) for x in centre]
        rows.append((7 * i % 1009, vector, draw.choice([1, 2, None]), "kept"))
    return rows


@pytest.mark.parametrize("owned", [1 << 16, 50])
def test_equals_plain_lloyd(spark, monkeypatch, owned):
    monkeypatch.setattr(vector_codes, "OWNED", owned)
    rows = made_up_vectors(500) + [(2000, None, 1, ""), (2001, [1.0, None] * 4, 1, ""), (2002, [float("nan")] * 8, 1, ""),
                                   (2003, [float("inf")] * 8, None, "")]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    expected, digest = plain_codes(rows, entries=40)
    found = code_columns(table, entries=40).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == expected and len(found) == 500
    assert {r["codebooks_sha256"] for r in found} == {digest}
    sums = {}
    labels = {i: label for i, _, label, _ in rows}
    for i, (_, error) in expected.items():
        sums[labels[i]] = sums.get(labels[i], 0) + error
    assert all(r["label_error"] == sums[labels[r["vec_id"]]] for r in found)


def test_few_and_odd_vectors(spark):
    rows = [(1, [0.5] * 6, 1, "a"), (1, [0.5] * 6, 1, "a"), (2, [1e30] * 6, 1, "b"), (3, [0.5], 1, "c"), (None, [0.5] * 6, 1, "d")]
    table = spark.createDataFrame(rows, SCHEMA)
    books = fit_codebooks(table)
    assert [len(book) for book in books.entries] == [3] * 4 and books.width == 6
    found = encode_vectors(table, books, error_col="distance").collect()
    assert sorted((r["error"], r["code"], r["distance"]) for r in found if r["code"]) == [
        ("a", [0] * 4, 0), ("a", [0] * 4, 0), ("b", [2] * 4, 0), ("d", [0] * 4, 0)]
    assert [r["distance"] for r in found if r["error"] == "c"] == [None]


def test_no_vectors(spark):
    assert code_columns(spark.createDataFrame([], SCHEMA)).collect() == []


def test_large_numbers_are_compared_exactly():
    entries = np.array([[1 << 27, 0], [(1 << 27) - 1, 1]])
    found, distance = nearest(np.array([[1 << 27, 0], [(1 << 27) - 1, 0]]), entries)
    assert found.tolist() == [0, 0] and distance.tolist() == [0, 1]
