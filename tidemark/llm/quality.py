"""Rule-based quality filtering with a short-circuit cascade.

Each rule is a boolean column over the text that is true where the rule
rejects it. The cascade estimates every rule's cost and rejection rate on a
sample, sorts the rules by rejections per second and evaluates them in that
order in one ``CASE``: a document pays only for the rules up to the first that
rejects it. The order changes the cost, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import let, read, staged, words

#: Rows of the sample that cost and rejection rate are estimated on.
SAMPLE_ROWS = 2000
#: Words in the windows that count as repeated when found twice in a text.
WINDOW = 8
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A named test; ``rejects`` maps the text and its array of words to a boolean column."""

    name: str
    rejects: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Estimate:
    """What a rule costs on the sample and the share of it that it rejects."""

    rule: Rule
    seconds: float
    rejected: float

    @property
    def worth(self) -> float:
        return self.rejected / max(self.seconds, 1e-3)


def _number(n: Column) -> Column:
    return F.coalesce(n, F.lit(0)).cast("long")


def word_chars(w: Column) -> Column:
    """Code points inside words."""
    return _number(F.length(F.array_join(w, "")))


def symbol_count(text: Column) -> Column:
    """Characters of ``SYMBOLS`` in the text."""
    return _number(F.regexp_count(text, F.lit(f"[{SYMBOLS}]")))


def duplicate_lines(text: Column) -> Column:
    """Lines holding a word that are equal to an earlier line."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _number(let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))))


def window_hashes(w: Column) -> Column:
    """A 64-bit hash of each window of ``WINDOW`` words, made from hashes of its halves."""
    half = WINDOW // 2
    halves = F.transform(w, lambda x, i: F.xxhash64(x, *[F.get(w, i + k) for k in range(1, half)]))
    whole = let(halves, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + half))))
    return F.when(F.size(w) < WINDOW, F.array().cast("array<long>")).otherwise(
        F.slice(whole, F.lit(1), F.size(w) - (WINDOW - 1)))


def repeated_words(hashes: Column) -> Column:
    """Words covered by windows that occur twice or more, from the text's window hashes.

    Texts without a repeated window stop after the distinct count. For the
    others, sorting the hashes brings equal windows together, and the covered
    words follow from the gaps between the repeated windows' positions.
    """
    none = F.lit(0).cast("long")

    def repeated(s: Column) -> Column:
        """Positions of the sorted (hash, position) pairs whose hash a neighbour shares."""
        same = F.filter(s, lambda x, i: F.coalesce(x["h"] == F.get(s, i - 1)["h"], F.lit(False))
                        | F.coalesce(x["h"] == F.get(s, i + 1)["h"], F.lit(False)))
        return F.sort_array(F.transform(same, lambda x: x["i"]))

    def covered(at: Column) -> Column:
        steps = F.transform(at, lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, none, lambda a, x: a + x)

    pairs = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), none).otherwise(
        let(let(pairs, repeated), covered))


def _share(w: Column, some: Column) -> Column:
    """Length of ``some`` against that of ``w``; 0 without words."""
    return F.coalesce(F.try_divide(F.size(some), F.size(w)), F.lit(0.0))


#: The rules every document must pass: 20 words, at most 30% of them in repeated windows.
BASE_RULES = (
    Rule("too_short", lambda t, w: F.size(w) < 20),
    Rule("repetitive", lambda t, w: 100 * let(window_hashes(w), repeated_words) > 30 * F.size(w)),
)
#: Rules of style, for documents that are long enough.
STYLE_RULES = (
    Rule("symbols", lambda t, w: symbol_count(t) > 0.2 * F.size(w)),
    Rule("words_without_letters", lambda t, w: F.regexp_count(t, F.lit(r"(?<!\S)[^\p{L}\s]++(?!\S)")) > 0.3 * F.size(w)),
    Rule("shouting", lambda t, w: 2 * F.regexp_count(t, F.lit(r"\p{Lu}{2}")) > 0.5 * word_chars(w)),
    Rule("exclamations", lambda t, w: F.regexp_count(t, F.lit("!")) > 0.3 * F.size(w)),
    Rule("word_length", lambda t, w: ~F.coalesce(F.try_divide(word_chars(w), F.size(w)), F.lit(0.0)).between(2.0, 20.0)),
    Rule("stutter", lambda t, w: _share(w, F.filter(w, lambda x, i: x == F.get(w, i - 1))) > 0.3),
    Rule("repeated_lines", lambda t, w: duplicate_lines(t) > 0.5 * F.size(F.split(t, "\n", -1))),
)


def estimate(docs: DataFrame, rules: Sequence[Rule], text: str = "text", rows: int = SAMPLE_ROWS) -> list[Estimate]:
    """Time each rule and measure its rejection rate on a random sample, best rule first.

    An empty table gives every rule the rate 0 and keeps the given order.
    """
    share = min(1.0, rows / max(docs.count(), 1))
    sample = docs.select(F.col(text).alias("text")).sample(share, seed=7)
    sample = staged(sample.withColumn("words", words(F.col("text"))), "quality-sample")

    def timed(test: Column) -> tuple[float, float]:
        began = time.perf_counter()
        found = sample.agg(F.avg(F.coalesce(test, F.lit(False)).cast("double"))).first()[0]
        return time.perf_counter() - began, found or 0.0

    timed(F.length("text") < 0)  # the first job pays for start-up
    idle, _ = timed(F.length("text") < 0)
    found = []
    for rule in rules:
        seconds, rejected = timed(rule.rejects(F.col("text"), F.col("words")))
        found.append(Estimate(rule, max(seconds - idle, 1e-3), rejected))
    return sorted(found, key=lambda e: -e.worth)


def cascade(text: Column, w: Column, order: Sequence[Estimate]) -> Column:
    """The name of the first rule in ``order`` that rejects the text; null if none does."""
    verdict = F.lit(None).cast("string")
    for e in reversed(order):
        verdict = F.when(F.coalesce(e.rule.rejects(text, w), F.lit(False)), F.lit(e.rule.name)).otherwise(verdict)
    return verdict


def keep_good(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = BASE_RULES + STYLE_RULES) -> DataFrame:
    """The documents that no rule rejects, with all their columns.

    A null or empty text has no words and is rejected as too short. Repeated
    rows are judged alike and all stay or go.
    """
    order = estimate(docs, rules, text)
    return docs.where(let(words(F.col(text)), lambda w: cascade(F.col(text), w, order)).isNull())


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document.

    One row per row of ``documents``: ``base_failed`` is true for documents
    under 20 words or with over 30% of their words in repeated windows, and
    ``kept`` is true where neither these nor the style rules reject it.
    """
    docs = read(spark, folder, "documents")
    order = estimate(docs, STYLE_RULES)
    text, w, n, repeated = F.col("text"), F.col("words"), F.col("n_words"), F.col("n_repeat_words")
    split = docs.select("doc_id", "text", words(text).alias("words"))
    measured = split.withColumn("windows", window_hashes(w)).select(
        "doc_id", "text", "words", F.size(w).cast("long").alias("n_words"), word_chars(w).alias("word_chars"),
        symbol_count(text).alias("n_symbols"), duplicate_lines(text).alias("n_dup_lines"),
        repeated_words(F.col("windows")).alias("n_repeat_words"))
    failed = (n < 20) | (100 * repeated > 30 * n)
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), F.when(failed, F.lit(False)).otherwise(cascade(text, w, order).isNull()).alias("kept"))
