"""Phrase collocations against a plain count of all phrases."""

import random
import re
from collections import Counter

import pytest

from formwright.llm.collocations import count_phrases, mine_collocations


def phrase_counts(docs, longest=5):
    """Occurrences of every phrase and number of words, by language."""
    phrases, words = {}, Counter()
    for _, text, lang in docs:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for i in range(len(found)):
                for j in range(i + 1, min(len(found), i + longest) + 1):
                    phrases.setdefault(lang, Counter())[tuple(found[i:j])] += 1
    return phrases, words


def plain_collocations(docs, best, least, longest=5):
    phrases, words = phrase_counts(docs, longest)
    rows = []
    for lang, counts in phrases.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = Counter()
        for p, a in frequent.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    if j - i < len(p):
                        inside[p[i:j]] = max(inside[p[i:j]], a)
        scored = []
        for p, a in frequent.items():
            if inside[p] >= a:
                continue
            cuts = [(1000 * a * words[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            rows.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(rows)


@pytest.fixture(scope="module")
def docs():
    draw = random.Random(5)
    words = ["the", "The", "of", "old", "town", "river", "é", "É", "a\x00b", "\x1c", "字", "x" * 300]
    ends = [" ", " ", " ", "\t", "  ", ", ", ". ", "\n", "\r\n", "\x0b", "!", "?;:"]
    rows = []
    for i in range(300):
        n = draw.choice([0, 1, 3, 40, 200])
        text = "".join(draw.choice(words) + draw.choice(ends) for _ in range(n))
        rows.append((i, text + "in the old town of the river" * draw.randint(0, 2), draw.choice(["en", "en", "en", "de", None])))
    return rows + rows[:40] + [(900, None, "en"), (901, "", "fr"), (902, ". , \n", "fr"), (903, "the of " * 5000, "en")]


@pytest.mark.parametrize("sizes", [{}, {"group": 200, "most": 400}, {"group": 1000, "most": 1}])
def test_equals_plain_counts(spark, docs, sizes):
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string").repartition(3)
    found = mine_collocations(table, best=50, least=20, **sizes)
    assert sorted(map(tuple, found.collect())) == plain_collocations(docs, 50, 20)


def test_counts_of_all_phrases(spark, docs):
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string")
    found, totals = count_phrases(table, least=7, longest=3, group=300, most=500)
    phrases, words = phrase_counts(docs, 3)
    expected = {(lang, " ".join(p), len(p), n) for lang, some in phrases.items() for p, n in some.items() if n >= 7}
    rows = [tuple(row) for row in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
    assert dict(map(tuple, totals.collect())) == {lang: n for lang, n in words.items() if n}


def test_words_across_slices(spark, monkeypatch):
    from formwright.llm import collocations

    monkeypatch.setattr(collocations, "TOGETHER", 7)
    words = collocations._Words()
    rows = [row for some in collocations._suffixes(["one two three four, five six", "", "seven"], words, 3) for row in some]
    assert [" ".join(words.listed[i].decode() for i in row if i) for row in rows] == [
        "one two three", "two three four", "three four", "four", "five six", "six", "seven"]


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, n long, rank int")
    assert mine_collocations(empty).collect() == []


def test_scores_beyond_64_bits(spark, monkeypatch):
    from formwright.llm import collocations

    # Made-up counts whose products need more than 64 bits.
    a, left, right, n = 3_000_000_007, 4_000_000_009, 5_000_000_021, 90_000_000_000_017
    phrases = spark.createDataFrame([("en", "a b", 2, a), ("en", "a", 1, left), ("en", "b", 1, right)],
                                    "lang string, phrase string, size int, n long")
    totals = spark.createDataFrame([("en", n)], "lang string, n long")
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: (phrases, totals))
    row = mine_collocations(None).first()
    assert row["score"] == 1000 * a * n // (left * right)
