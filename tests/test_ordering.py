"""Blocked ordering helpers against brute-force Python on small made-up groups."""

import random

from pyspark.sql import functions as F

from formwright.operators.ordering import explode_range, forward_fill, global_rank, number_rows


def _rows(seed=7, groups=("a", "b", "c"), n=40):
    rnd = random.Random(seed)
    out = []
    for g in groups:
        positions = rnd.sample(range(1, 200), n)
        for p in positions:
            out.append((g, p, rnd.choice([None, None, "x", "y", "z"])))
    out.append(("lonely", 5, None))
    return out


def test_forward_fill_matches_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, pos int, v string")
    got = {(r.g, r.pos): r.filled for r in forward_fill(df, ["g"], "pos", "v", "filled", block_size=8).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        last = None
        for _, pos, v in sorted(r for r in rows if r[0] == g):
            last = v if v is not None else last
            want[(g, pos)] = last
    assert got == want


def test_number_rows_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(g, rnd.randint(1, 5), rnd.choice([True, False]), rnd.randint(1, 60), rnd.choice([None, 1, 2]))
            for g in "pq" for _ in range(80)]
    rows = list({(r[0], r[1], r[2], None if r[2] else r[3], r[4]) for r in rows})
    df = spark.createDataFrame(rows, "g string, col int, total boolean, row int, lk int")
    block = F.when(F.col("total"), F.lit(2**31 - 1)).otherwise(F.floor(F.col("row") / 7).cast("int"))
    out = number_rows(df, ["g"], ["col", block],
                      [F.col("total").asc(), F.col("row").asc(), F.col("lk").asc_nulls_first()], "n").collect()
    got = {(r.g, r.col, r.total, r.row, r.lk): r.n for r in out}

    def key(r):
        return (r[1], r[2], r[3] if r[3] is not None else 0, -1 if r[4] is None else r[4])

    want = {}
    for g in "pq":
        for i, r in enumerate(sorted((r for r in rows if r[0] == g), key=key)):
            want[r] = i
    assert got == want


def test_global_rank_matches_sort(spark):
    rnd = random.Random(11)
    rows = [(rnd.choice([None, "k1", "k2", "k3"]), rnd.randint(0, 9), i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, q int, id int")
    order = [F.col("k").asc_nulls_first(), F.col("q").desc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.rank for r in global_rank(df, order, "rank", partitions=5).collect()}
    ordered = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or ""), -r[1], r[2]))
    assert got == {r[2]: i for i, r in enumerate(ordered, start=1)}


def test_explode_range_matches_python(spark):
    rows = [("a", 1, 10), ("b", 5, 4), ("c", 3, 3), ("d", 0, 100)]
    df = spark.createDataFrame(rows, "g string, lo int, hi int")
    got = sorted((r.g, r.x) for r in explode_range(df, F.col("lo"), F.col("hi"), "x", chunk=7).collect())
    assert got == sorted((g, x) for g, lo, hi in rows for x in range(lo, hi + 1))
