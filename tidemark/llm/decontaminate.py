"""Finding benchmark passages inside training documents.

Questions and answers are cut into windows of ``WINDOW`` consecutive words,
and one Aho-Corasick automaton holds the windows. Each document is normalised
and scanned once; matches are mapped back to positions in the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read, staged
from tidemark.session import ship_package

WINDOW = 10
#: Benchmark text that one automaton holds, in about 500 times as much memory; more text takes more scans.
AUTOMATON_BYTES = 1_500_000

RESULT = "n_words long, items array<string>, runs array<struct<word:long,words:long,start:long,end:long>>"
_RUN = pa.struct([("word", pa.int64()), ("words", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])

# Letters and digits of ASCII, lower-cased, and all bytes of other characters stay; the rest becomes a space.
_NORMAL = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32
                for b in range(256))


def windows(text: str | None, size: int = WINDOW) -> set[bytes]:
    """The windows of an item; an item of fewer words, but not none, is one window."""
    found = (text or "").encode().translate(_NORMAL).split()
    return {b" ".join(found[i:i + size]) for i in range(max(len(found) - size, 0) + 1)} - {b""}


def automaton(items: list[tuple[str, str | None]]) -> ahocorasick.Automaton:
    """All windows of ``(item id, text)`` pairs, each with its length and the items it occurs in."""
    owners: dict[bytes, set[str]] = {}
    for item, text in items:
        for w in windows(text):
            owners.setdefault(w, set()).add(item)
    found = ahocorasick.Automaton()
    for w, ids in owners.items():
        # one character per byte; the spaces keep matches on word boundaries
        found.add_word(f" {w.decode('latin-1')} ", (len(w) + 2, ids))
    found.make_automaton()
    return found


def scan(machine: ahocorasick.Automaton, raw: bytes) -> tuple[int, set[str], list[tuple[int, int]]]:
    """Words of a text, the items found in it and the matches as ranges of words."""
    found = raw.translate(_NORMAL).split()
    if not found or not len(machine):
        return len(found), set(), []
    normal = b" ".join((b"", *found, b""))
    matches = [(end + 1 - size, end, ids) for end, (size, ids) in machine.iter(normal.decode("latin-1"))]
    if not matches:
        return len(found), set(), []
    gaps = np.flatnonzero(np.frombuffer(normal, np.uint8) == 32)
    first, last = (np.searchsorted(gaps, [m[k] for m in matches]).tolist() for k in (0, 1))
    return len(found), set().union(*(m[2] for m in matches)), list(zip(first, last))


def _joined(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for a, b in sorted(ranges):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _located(raw: bytes, ranges: list[tuple[int, int]]) -> list[dict]:
    """Ranges of words with the code points they cover in the original text."""
    if not ranges:
        return []
    inside = np.frombuffer(raw.translate(_NORMAL), np.uint8) != 32
    edges = np.diff(np.concatenate(([False], inside, [False])).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    points = np.concatenate(([0], np.cumsum((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)))
    return [{"word": a, "words": b - a, "start": int(points[starts[a]]), "end": int(points[ends[b - 1]])} for a, b in ranges]


def _scanner(items: list[tuple[str, str | None]]):
    @F.arrow_udf(RESULT)
    def found(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        machine = automaton(items)
        for texts, before in batches:
            counts, names, runs = [], [], []
            for raw, old in zip(texts.cast(pa.binary()), before):
                raw, old = raw.as_py() or b"", old.as_py() or {"items": [], "runs": []}
                n, ids, ranges = scan(machine, raw)
                counts.append(n)
                names.append(sorted(ids.union(old["items"])))
                runs.append(_located(raw, _joined(ranges + [(r["word"], r["word"] + r["words"]) for r in old["runs"]])))
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(names, pa.list_(pa.string())), pa.array(runs, pa.list_(_RUN))],
                names=["n_words", "items", "runs"])

    return found


def find_items(docs: DataFrame, benchmark: DataFrame, into: str, text: str = "text", block_bytes: int = AUTOMATON_BYTES) -> DataFrame:
    """Add column ``into`` with what each document holds of the benchmark.

    It is a struct of ``n_words``, ``items`` (ids of the items with a window in
    the text, sorted as strings) and ``runs`` (merged matches: first word,
    number of words, and the code points from ``start`` to ``end``). Null and
    empty texts have no words and no matches, on either side; an item with a
    null id is named ``null``. Repeated rows are scanned alike.

    The automaton goes to every task, so its size is bounded: a benchmark of
    over ``block_bytes`` is split by hash, and the documents are scanned once
    for each part, adding to what earlier scans found. They are written in
    between, so that a task never holds two automata.
    """
    ship_package(docs.sparkSession)
    benchmark = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // block_bytes) or 1
    docs = docs.withColumn(into, F.lit(None).cast(f"struct<{RESULT.replace(' long', ':long').replace('items ', 'items:').replace('runs ', 'runs:')}>"))
    for part in range(parts):
        docs = staged(docs, "scanned-documents") if part else docs
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        docs = docs.withColumn(into, _scanner([tuple(r) for r in rows])(F.col(text), F.col(into)))
    return docs


def hit_words(found: Column) -> Column:
    """Words of the document that lie in a match."""
    return F.aggregate(found["runs"], F.lit(0).cast("long"), lambda a, r: a + r["words"])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    found = find_items(docs, benchmark, "_benchmark_items")
    return found.where(F.size(F.col("_benchmark_items")["items"]) == 0).drop("_benchmark_items")


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in every document and the words they cover."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = find_items(docs, read(spark, folder, "benchmark"), "found").withColumn("n_hit", hit_words(F.col("found")))
    return found.select(
        "doc_id", "found.n_words", "n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.col("found.runs").alias("runs"))
