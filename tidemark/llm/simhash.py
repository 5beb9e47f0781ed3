"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints link when they differ in at most three of 64 bits. Candidates
come from the pigeonring principle. Cut the ring of 64 bits into eight segments:
if two fingerprints differ in three bits, then from some segment on, each chain of
k segments differs in at most 3k/8 bits. So two segments in a row are equal
and the next three differ in one bit together, which leaves two of these equal
as well: any linked pair shares four of the segments, one of 24 choices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read, staged
from tidemark.llm.components import components
from tidemark.session import ship_package

SHINGLE = 3
MAX_BITS = 3
#: Fingerprints with equal segments that one task compares; larger buckets are compared in blocks.
BUCKET = 20_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: From the start of a chain: bits of the first segments and how many of them may differ.
_CHAIN = tuple((np.uint64((1 << (8 * k)) - 1), MAX_BITS * k // 8) for k in (5, 7, 8))
#: The segments after the start that a pair has in common, one choice for each that may differ.
_SHARED = (0xFFFF00FFFF, 0xFF00FFFFFF, 0x00FFFFFFFF)


def fingerprint(text: bytes, size: int = SHINGLE) -> int:
    """Bit k is 1 if it is set in over half of the hashes of the text's shingles; 0 without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[:max(len(words) - size + 1, 1)].tolist()
    ends = ends[min(size, len(words)) - 1:].tolist()
    ones = np.zeros(64, np.int64)
    for k in range(0, len(starts), 65_536):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts[k:k + 65_536], ends[k:k + 65_536])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(text: Column) -> Column:
    """The fingerprint of each text as a signed number; 0 for null."""
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py() or b"") for t in texts.cast(pa.binary())], pa.int64())

    return F.arrow_udf(of, "long")(text)


def _linked(keys: np.ndarray, rings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all near fingerprints with equal keys; ``keys`` is sorted.

    A pair that earlier links already connect gives no further link, so a
    bucket gives fewer links than it has fingerprints.
    """
    root = np.arange(len(keys))
    first, second, found = np.arange(len(keys)), None, []
    for step in range(1, len(keys)):
        first = first[first + step < len(keys)]
        first = first[keys[first + step] == keys[first]]
        if not len(first):
            break
        second = first + step
        differ = rings[first] ^ rings[second]
        near = root[first] != root[second]
        for mask, most in _CHAIN:
            near &= np.bitwise_count(differ & mask) <= most
        for a, b in zip(first[near].tolist(), second[near].tolist()):
            x, y = a, b
            while root[x] != x:
                x = root[x]
            while root[y] != y:
                y = root[y]
            if x != y:
                root[max(x, y)] = min(x, y)
                found.append((a, b))
        if near.any():
            while (higher := root[root]).tolist() != root.tolist():
                root = higher
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between near fingerprints of each bucket; a partition's rows are sorted by bucket."""
    def links(keys: np.ndarray, starts: np.ndarray, rings: np.ndarray) -> pa.RecordBatch:
        turn = (8 * starts).astype(np.uint64)
        prints = (rings << turn | rings >> (np.uint64(64) - turn) % np.uint64(64)).view(np.int64)
        a, b = _linked(keys, rings)
        return pa.RecordBatch.from_arrays([pa.array(prints[a]), pa.array(prints[b])], names=["a", "b"])

    rest = None
    for batch in batches:
        now = [batch.column(k).to_numpy(zero_copy_only=False) for k in range(3)]
        now[2] = now[2].view(np.uint64)
        if rest is not None:
            now = [np.concatenate(x) for x in zip(rest, now)]
        whole = int(np.searchsorted(now[0], now[0][-1])) if len(now[0]) else 0  # the last bucket may go on
        rest = [x[whole:] for x in now]
        if whole:
            yield links(*(x[:whole] for x in now))
    if rest is not None and len(rest[0]):
        yield links(*rest)


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect all near fingerprints of the distinct column ``print``."""
    keys = []
    for start in range(8):
        ring = F.col("print") if not start else F.shiftrightunsigned("print", 8 * start).bitwiseOR(
            F.shiftleft("print", 64 - 8 * start))
        keys += [F.struct(F.xxhash64(F.lit(3 * start + k), ring.bitwiseAND(F.lit(shared))).alias("key"),
                          F.lit(start).cast("long").alias("start"), ring.alias("ring")) for k, shared in enumerate(_SHARED)]
    buckets = prints.select(F.inline(F.array(*keys)))
    large = staged(buckets.groupBy("key").count().where(F.col("count") > BUCKET), "large-buckets")
    if not large.isEmpty():
        # each pair of blocks of a large bucket becomes a bucket of its own
        blocks = F.coalesce(F.ceil(F.col("count") / BUCKET), F.lit(1)).cast("int")
        block = F.pmod(F.xxhash64("ring"), blocks).cast("int")
        pair = F.explode(F.transform(F.sequence(F.lit(0), blocks - 1), lambda x: F.xxhash64("key", F.least(x, block), F.greatest(x, block))))
        buckets = buckets.join(large, "key", "left").select(pair.alias("key"), "start", "ring")
    return buckets.repartition("key").sortWithinPartitions("key").mapInArrow(_compare, "a long, b long")


def near_groups(rows: DataFrame, key: str) -> DataFrame:
    """Add ``component_id`` to rows with a fingerprint ``print``.

    It is the smallest ``key`` that near links reach from the row, its own
    included. Rows with equal fingerprints are grouped first, so a text that
    is repeated any number of times is compared once. Null keys count only
    where a whole group has no other.
    """
    distinct = staged(rows.groupBy("print").agg(F.min(key).alias("low")), "fingerprints")
    member = components(near_links(distinct.select("print"))).withColumnRenamed("node", "print")
    joined = staged(member.join(distinct, "print"), "linked-fingerprints")
    lowest = joined.groupBy("component").agg(F.min("low").alias("lowest"))
    linked = joined.join(lowest, "component").select("print", "lowest")
    ids = distinct.join(linked, "print", "left").select("print", F.coalesce("lowest", "low").alias("component_id"))
    return rows.join(ids, "print")


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One document of each group of near duplicates, with all its columns.

    The row with the smallest key stays, null keys last; of repeated rows one
    stays. Null and empty texts are equal to each other, so one of them stays.
    """
    ship_package(docs.sparkSession)
    # numbered once and written, so that even equal rows can be told apart
    numbered = staged(docs.withColumns({
        "_print": fingerprints(F.col(text)), "_row": F.monotonically_increasing_id()}), "numbered-documents")
    place = F.struct(F.col(key).isNull().alias("unknown"), F.col(key).alias("key"), F.col("_row").alias("row"))
    groups = near_groups(numbered.select(F.col("_print").alias("print"), place.alias("place")), "place")
    copies = groups.where(F.col("place.row") != F.col("component_id.row")).select(F.col("place.row").alias("_row"))
    return numbered.join(copies, "_row", "left_anti").select(*docs.columns)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the group of near duplicates it belongs to."""
    ship_package(spark)
    docs = read(spark, folder, "documents").select("doc_id", fingerprints(F.col("text")).alias("print"))
    return near_groups(staged(docs, "document-fingerprints"), "doc_id").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
