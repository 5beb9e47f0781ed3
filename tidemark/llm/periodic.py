"""Finding runs of words that repeat with a fixed period, and collapsing them.

A text is compressed into a run-length grammar: rounds of block compression
(equal neighbours become one symbol) and pair compression (chosen neighbours
become one symbol) give ever shorter texts, in which equal passages get equal
symbols but for a few at their ends. Comparing two places climbs these levels
while the passages agree and descends where they differ, so it takes steps by
the logarithm of the length. A run of four periods holds a multiple of twice
its period with two whole periods after it. So for each period only places on
that grid are compared, to the right and to the left, which gives the run's
exact ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.grams import pieces
from tidemark.session import ship_package

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4

RUNS = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@dataclass(frozen=True)
class Level:
    """One round of compression: ``starts`` has the first child of each symbol and the number of all children."""

    symbols: np.ndarray
    starts: np.ndarray
    parent: np.ndarray
    pairs: bool

    def mirrored(self) -> Level:
        last = len(self.symbols) - 1
        return Level(self.symbols[::-1], self.starts[-1] - self.starts[::-1], last - self.parent[::-1], self.pairs)


def _compressed(symbols: np.ndarray, first: np.ndarray, pairs: bool) -> Level:
    """Joins symbols up to the next place where ``first`` is true and names the results, equal ones alike."""
    starts = np.append(np.flatnonzero(first), len(symbols))
    sizes = np.diff(starts)
    head, most = symbols[starts[:-1]], int(symbols.max()) + 2
    rest = np.where(sizes == 2, symbols[np.minimum(starts[:-1] + 1, len(symbols) - 1)] + 1, 0) if pairs else sizes
    names, _ = pd.factorize(head * max(most, int(rest.max()) + 1) + rest)
    return Level(names.astype(np.int64), starts, np.cumsum(first) - 1, pairs)


def grammar(text: np.ndarray) -> list[Level]:
    """Levels of the text, each shorter than the one before, until no symbol occurs twice."""
    levels, symbols, turn = [], text, 0x9E3779B97F4A7C15
    while len(symbols) > 1 and symbols.max() + 1 < len(symbols):
        other = np.concatenate(([True], symbols[1:] != symbols[:-1]))
        if not other.all():
            levels.append(_compressed(symbols, other, pairs=False))
            symbols = levels[-1].symbols
        # a random half of all symbols may begin a pair, the others may end one
        turn = (turn * 6364136223846793005 + 1442695040888963407) % 2**64
        begins = ((symbols.astype(np.uint64) + np.uint64(1)) * np.uint64(turn | 1) >> np.uint64(63)).astype(bool)
        ends = np.concatenate(([False], begins[:-1] & ~begins[1:]))
        other = np.concatenate(([False], ~begins[:-1] & begins[1:]))
        levels.append(_compressed(symbols, ~(ends if ends.sum() >= other.sum() else other), pairs=True))
        symbols = levels[-1].symbols
    return levels


def agreement(text: np.ndarray, levels: list[Level], i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """How many symbols from ``i`` on are equal to those from ``j`` on; the text's last symbol occurs once."""
    a, b = i.copy(), j.copy()
    active, ended, below = np.arange(len(i)), [], text
    for level in levels:
        x, y = a[active], b[active]
        up, other = level.parent[x], level.parent[y]
        left, right = level.starts[up + 1] - x, level.starts[other + 1] - y
        inside = (level.starts[up] != x) | (level.starts[other] != y)
        equal = below[x] == below[y]
        step = np.where(inside & equal, np.minimum(left, right), 0)
        done = inside & (~equal | (left != right))
        a[active], b[active] = np.where(done, x + step, up + (step > 0)), np.where(done, y + step, other + (step > 0))
        ended.append(active[done])
        active, below = active[~done], level.symbols
    # all that is left differs at once, as no symbol of the last level occurs twice
    for k in range(len(levels) - 1, -1, -1):
        level, below = levels[k], levels[k - 1].symbols if k else text
        x, y = a[active], b[active]
        first, second = level.starts[x], level.starts[y]
        most = 1 if level.pairs else np.minimum(level.starts[x + 1] - first, level.starts[y + 1] - second)
        step = np.where(below[first] == below[second], most, 0)
        a[active], b[active] = first + step, second + step
        active = np.concatenate((active, ended[k]))
    return a - i


def find_runs(text: np.ndarray, longest: int) -> np.ndarray:
    """Start, end and smallest period of every run in a text whose first and last symbol occur once.

    No run may be longer than ``longest``. Symbols are numbered from 0.
    """
    levels, size = grammar(text), len(text)
    back = [level.mirrored() for level in levels]
    found, period, inside = [], [0], np.zeros(size, np.int64)
    low = 1
    while LEAST_PERIODS * low <= longest:
        # periods of one round are not multiples of each other
        grid, steps = [], []
        for q in range(low, min(2 * low, longest // LEAST_PERIODS + 1)):
            n = (size - 2 * q) // (2 * q) + 1
            if n < 1:
                break
            at = np.flatnonzero(text[:size - q:2 * q][:n] == text[q::2 * q][:n]) * (2 * q)
            at = at[text[at + q - 1] == text[at + 2 * q - 1]]
            grid.append(at)
            steps.append(np.full(len(at), q))
        low *= 2
        if not grid:
            break
        i, q = np.concatenate(grid), np.concatenate(steps)
        # a multiple of a known run's period gives that run again
        known = inside[i]
        fresh = (known == 0) | (known != inside[i + q]) | (q % np.maximum(np.array(period)[known], 1) != 0)
        i, q = i[fresh], q[fresh]
        if not len(i):
            continue
        end = i + q + agreement(text, levels, i, i + q)
        start = i - agreement(text[::-1], back, size - i, size - i - q)
        long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
        runs = np.unique(np.stack((start[long], end[long], q[long]), 1), axis=0)
        for a, b, p in runs.tolist():
            inside[a:b] = len(period)
            period.append(p)
        found.append(runs)
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    new = np.concatenate(([True], (runs[1:, :2] != runs[:-1, :2]).any(1)))[:len(runs)]
    return runs[new]


def _of_texts(texts: list[bytes]) -> tuple[list[list[dict]], list[str]]:
    """Runs and collapsed text of each text, found in all of them at once."""
    split, codes, start, offsets = [t.split() for t in texts], [np.zeros(1, np.int64)], 1, [1]
    for found in split:
        # each text has symbols of its own, so no passage goes on into the next text
        table = dict.fromkeys(found)
        table = dict(zip(table, range(start, start + len(table))))
        start += len(table)
        codes.append(np.fromiter(map(table.__getitem__, found), np.int64, len(found)))
        offsets.append(offsets[-1] + len(found))
    runs = find_runs(np.concatenate([*codes, [start]]), max(map(len, split), default=0))
    ends = np.searchsorted(runs[:, 0], offsets)
    listed, collapsed = [], []
    for k, found in enumerate(split):
        own = runs[ends[k]:ends[k + 1]] - [offsets[k], offsets[k], 0]
        own = own[np.lexsort((own[:, 2], own[:, 0]))].tolist()
        listed.append([{"start": a, "length": b - a, "period": p} for a, b, p in own])
        if own:
            keep = np.ones(len(found), bool)
            for a, b, p in own:
                keep[a + p:b] = False
            found = compress(found, keep.tolist())
        collapsed.append(b" ".join(found).decode())
    return listed, collapsed


def periodic_runs(text: Column) -> Column:
    """The runs of each text, by start and period, and the text with each run cut to its first period.

    Words are split at ASCII white space and numbered from 0. A run is a
    stretch of words with smallest period ``period`` that no neighbouring word
    continues, at least ``LEAST_WORDS`` words and ``LEAST_PERIODS`` periods
    long. The collapsed text has single spaces. A null or empty text has no
    runs and collapses to an empty one; equal texts give equal results. A text
    of any length is taken whole, texts of ordinary length many at a time.
    """
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            runs, collapsed = [], []
            for a, b in pieces(batch):
                one = _of_texts([t.as_py() or b"" for t in batch[a:b].cast(pa.binary())])
                runs += one[0]
                collapsed += one[1]
            yield pa.StructArray.from_arrays([pa.array(runs, pa.list_(_RUN)), pa.array(collapsed, pa.string())], names=["runs", "collapsed"])

    return F.arrow_udf(found, RUNS)(text)


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with all their columns, each text with runs replaced by its collapsed form; others stay as they are."""
    ship_package(docs.sparkSession)
    found = docs.withColumn("_periodic", periodic_runs(F.col(text)))
    return found.withColumn(text, F.when(F.size("_periodic.runs") > 0, F.col("_periodic.collapsed")).otherwise(F.col(text))).drop("_periodic")


def run_report(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, its longest run and check sums of all runs and of the collapsed text.

    Of runs with the same length the first counts, then the one with the
    smallest period; without runs its columns are null.
    """
    ship_package(docs.sparkSession)
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(
        r["start"].cast("string"), F.lit(","), r["length"].cast("string"), F.lit(","), r["period"].cast("string"), F.lit("\n"))), "")
    length, start, period = best["length"], -best["start"], -best["period"]
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
