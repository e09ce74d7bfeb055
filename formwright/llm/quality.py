"""Rule-based quality filter: a table of thresholds compiled into one Spark projection.

All counts come from built-in functions over the words and lines of one row, so a text is read
once, nothing is shuffled and no Python runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from formwright.llm.text import SPACE, let

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine für ich ist mit nicht sich sie und von zu als "
    "avec ce dans de des du elle en est et il la le les par pas pour que qui sur un une "
    "al como con del el en es la las lo los no para por que se su un una y"
).split()


class Rule(NamedTuple):
    """A ratio of two counts that has to lie between two bounds; None leaves a side open."""

    name: str
    part: str
    whole: str
    least: float | None
    most: float | None


RULES = (
    Rule("mean_word_length", "word_chars", "n_words", 2.0, 12.0),
    Rule("symbol_ratio", "n_symbols", "n_words", None, 0.1),
    Rule("stop_word_ratio", "n_stop_words", "n_words", 0.05, None),
    Rule("duplicate_line_ratio", "n_dup_lines", "n_lines", None, 0.4),
    Rule("capitals_ratio", "n_capital_pairs", "word_chars", None, 0.2),
)


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur twice or more in the text.

    Windows are compared by a 64-bit hash of their three words.  Sorted hashes show which of them
    repeat.  Few repeated hashes are looked up window by window; many are found by sorting the
    windows with their places, which takes longer but not more than n log n.  The places, in text
    order, then say how many words the repeated windows cover together."""
    def windows(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - 2, F.lit(0))
        return F.transform(F.slice(hashes, F.lit(1), last), lambda h, i: F.xxhash64(
            h, F.get(hashes, i + 1), F.get(hashes, i + 2)))

    def looked_up(rows: Column, again: Column) -> Column:
        return F.array_compact(F.transform(rows, lambda h, i: F.when(F.array_contains(again, h), i)))

    def side_by_side(rows: Column) -> Column:
        same = lambda placed, row, i: F.coalesce(F.get(placed, i)["h"] == row["h"], F.lit(False))
        return let(F.sort_array(F.transform(rows, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), lambda placed:
                    F.sort_array(F.transform(F.filter(placed, lambda row, i: same(placed, row, i + 1) | same(
                        placed, row, i - 1)), lambda row: row["i"])))

    def starts(rows: Column) -> Column:
        again = let(F.sort_array(rows), lambda s: F.array_distinct(F.filter(s, lambda h, i: h == F.get(s, i + 1))))
        return let(again, lambda found: F.when(F.size(found) <= 32, looked_up(rows, found)).otherwise(
            side_by_side(rows)))

    def covered(found: Column) -> Column:
        steps = F.transform(found, lambda s, i: F.least(F.lit(3), F.coalesce(F.get(found, i + 1) - s, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return let(hashes, lambda h: let(windows(h), lambda rows: let(starts(rows), covered)))


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Struct of the counts that the rules weigh.  A null text counts as an empty one."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACE))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    stops = [form for word in sorted(set(stop_words)) for form in (word, word.capitalize())]
    counts = let(words, lambda w: F.struct(
        F.size(w).alias("n_words"), F.length(F.array_join(w, "")).alias("word_chars"),
        _repeat_words(w).alias("n_repeat_words"), F.size(F.filter(w, lambda x: x.isin(stops))).alias("n_stop_words")))
    by_line = let(lines, lambda x: F.struct(
        F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    fields = {name: counts[name] for name in ("n_words", "word_chars", "n_repeat_words", "n_stop_words")}
    fields |= {name: by_line[name] for name in ("n_lines", "n_dup_lines")}
    fields["n_symbols"] = F.regexp_count(text, F.lit(r"[#*$%&|<>]"))
    fields["n_capital_pairs"] = F.regexp_count(text, F.lit(r"\p{Lu}{2}"))
    return F.struct(*[value.cast("long").alias(name) for name, value in fields.items()])


def compile_rules(rules: Sequence[Rule] = RULES) -> Column:
    """Names of the rules that a row of counts breaks, as one array expression."""
    checks = []
    for rule in rules:
        ratio = F.col(rule.part) / F.nullif(F.col(rule.whole), F.lit(0))
        low = ratio < rule.least if rule.least is not None else F.lit(False)
        high = ratio > rule.most if rule.most is not None else F.lit(False)
        checks.append(F.when(F.coalesce(low | high, F.lit(False)), F.lit(rule.name)))
    return F.array_compact(F.array(*checks))


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_words: int = 50,
                  most_repeat_percent: int = 50, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Counts and verdict for every document.

    Returns the id, the counts of ``text_counts``, ``base_failed`` (too few words, or too many of
    them inside repeated three-word windows), ``broken_rules`` and ``kept``.  Null and empty texts
    have zero words and fail.  Every input row gives one row, repeated rows included."""
    counts = docs.select(F.col(id_col).alias("doc_id"), text_counts(F.col(text_col).cast("string")).alias("c"))
    rows = counts.select("doc_id", "c.*")
    failed = (F.col("n_words") < least_words) | (
        100 * F.col("n_repeat_words") > most_repeat_percent * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed).withColumn("broken_rules", compile_rules(rules))
    return rows.withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
