"""Scoring documents by the difference of two language models.

A target model is learned from wanted documents and a background model from
all others. Each gives the chance of every word, alone and together with the
word before it, over one shared vocabulary; counts are scaled so that both
models have the same size. A document's score is the mean over its words of the
target model's loss less the background model's: the lower it is, the more the
document resembles the target.

Words and pairs are numbered by hashes. The most frequent ones, a bounded number,
are counted first, and every task has their counts. All others are dealt out by
hash, packed in arrays, to tasks that count each one over all documents and give
every document its part of the losses.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import count_words, read, staged
from tidemark.llm.grams import pieces, runs, summed
from tidemark.session import ship_package

#: What is added to each count, once both models are scaled to the size of the corpus.
PRIOR = 20.0
#: Words and pairs whose counts every task has at most; each is in ``LEAST`` of ``SAMPLE`` documents.
FREQUENT, LEAST, SAMPLE = 50_000, 10, 20_000
#: Different words and pairs of documents that are counted at once.
BUCKET = 1_000_000

_PACKED = "bucket int, keys binary, counts binary, docs binary, sizes binary"
_LOW = np.uint64(2 ** 47 - 1)


def _grams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different words and pairs: number of the text, key and count; and the number of words in each text.

    The lowest bit of a key tells pairs from words.
    """
    split = [t.split() for t in texts]
    sizes = np.array([len(s) for s in split], np.int64)
    table: dict[bytes, int] = {}
    code = np.array([table.setdefault(w, len(table)) for s in split for w in s], np.int64)
    if not len(code):
        return (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64), sizes)
    text, width = np.repeat(np.arange(len(split)), sizes), len(table) + 1
    hashes = np.array([xxhash.xxh64_intdigest(w, 42) for w in table] + [0], np.uint64)  # the last stands before each text
    before = np.concatenate(([width - 1], code[:-1]))
    before[runs(text)[1]] = width - 1
    word, n_word = np.unique(text * width + code, return_counts=True)
    pair, n_pair = np.unique((text * width + before) * width + code, return_counts=True)
    of_pair, pair = np.divmod(pair, width * width)
    left, right = hashes[pair // width], hashes[pair % width]
    mixed = (left ^ (left >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + right
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    kind = np.uint64(1)
    keys = np.concatenate((hashes[word % width] & ~kind, mixed ^ (mixed >> np.uint64(32)) | kind))
    return np.concatenate((word // width, of_pair)), keys, np.concatenate((n_word, n_pair)), sizes


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """The documents' keys, and the grams of their texts, some documents at a time."""
    for batch in batches:
        for a, b in pieces(batch.column(1)):
            yield (batch.column(0)[a:b].to_numpy(), *_grams([t.as_py() or b"" for t in batch.column(1)[a:b].cast(pa.binary())]))


def _key(text: str, wanted: str) -> Column:
    """A number for each text and side, even for wanted ones; equal documents share it, as they share their losses."""
    side = F.coalesce(F.col(wanted).cast("boolean"), F.lit(False))
    return F.shiftleft(F.xxhash64(text), 1).bitwiseOR(F.when(side, 0).otherwise(1).cast("long"))


def _frequent(docs: DataFrame, text: str) -> np.ndarray:
    """Keys of the words and pairs that most documents of a sample hold, sorted."""
    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, _, keys, _, _ in _texts(batches):
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], names=["key"])

    rows = docs.select(F.lit(0), text).where(F.col(text).isNotNull())
    sample = rows.sample(min(1.0, SAMPLE / max(docs.count(), 1)), seed=7)
    often = sample.mapInArrow(distinct, "key long").groupBy("key").count().where(F.col("count") >= LEAST)
    found = often.orderBy(F.desc("count"), "key").limit(FREQUENT).toArrow()
    return np.sort(found["key"].to_numpy().view(np.uint64))


def _counts(rows: DataFrame, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Target and background counts of all frequent keys, and of all words."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, len(frequent) + 1), np.int64)
        for docs, text, keys, n, sizes in _texts(batches):
            place = np.searchsorted(frequent, keys)
            known = np.flatnonzero(np.append(frequent, np.uint64(0))[place] == keys) if len(frequent) else np.zeros(0, np.int64)
            side = (docs & 1)[text[known]]
            for k in (0, 1):
                total[k, :-1] += np.bincount(place[known][side == k], n[known][side == k], len(frequent)).astype(np.int64)
                total[k, -1] += sizes[(docs & 1) == k].sum()
        seen = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(seen), *map(pa.array, total[:, seen])], names=["place", "target", "background"])

    found = rows.mapInArrow(count, "place long, target long, background long").groupBy("place").agg(
        F.sum("target").alias("target"), F.sum("background").alias("background")).toArrow()
    total = np.zeros((2, len(frequent) + 1), np.int64)
    total[:, found["place"].to_numpy()] = found["target"].to_numpy(), found["background"].to_numpy()
    return total[:, :-1], total[:, -1]


def _gain(counts: np.ndarray, n: np.ndarray, side: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """For both models, what ``n`` words lose less than unseen ones would; a document's own counts are left out of its model."""
    rest = counts - np.stack((np.where(side == 0, n, 0), np.where(side == 1, n, 0)))
    return n * np.log1p(rest * scale[:, None] / PRIOR)


def _packed(rows: DataFrame, frequent: np.ndarray, counts: np.ndarray, scale: np.ndarray, buckets: int) -> DataFrame:
    """The other words and pairs, a row for each bucket and some documents, and rows with the documents' gains so far."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for turn, (docs, text, keys, n, sizes) in enumerate(_texts(batches)):
            place = np.searchsorted(frequent, keys)
            known = np.append(frequent, np.uint64(0))[place] == keys if len(frequent) else np.zeros(len(keys), bool)
            at = np.flatnonzero(known)
            gains = _gain(counts[:, place[at]], n[at], (docs & 1)[text[at]], scale)
            sums = np.stack([*(np.bincount(text[at], g, len(docs)) for g in gains), sizes]).astype(np.float64)
            out = [(turn % buckets, None, None, docs.tobytes(), sums.tobytes())]
            text, keys, n = text[~known], keys[~known], n[~known]
            bucket, rest = (keys >> np.uint64(1)) % np.uint64(buckets), (keys >> np.uint64(1)) // np.uint64(buckets)
            order = np.lexsort((text, bucket))
            text, n, bucket = text[order], n[order], bucket[order]
            # the bucket and 47 more bits tell keys apart
            short = ((rest & _LOW) << np.uint64(1) | keys & np.uint64(1))[order].view(np.uint8).reshape(-1, 8)[:, :6]
            found, starts = runs(bucket)
            for b, start, end in zip(found.tolist(), starts, np.append(starts[1:], len(bucket))):
                own, first = runs(text[start:end])
                out.append((b, short[start:end].tobytes(), n[start:end].astype(np.uint32).tobytes(), docs[own].tobytes(),
                            np.diff(np.append(first, end - start)).astype(np.uint32).tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), *[pa.binary()] * 4))],
                                             names=["bucket", "keys", "counts", "docs", "sizes"])

    return rows.mapInArrow(pack, _PACKED)


def _count_bucket(parts: list[tuple], scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Documents with their gains from the words and pairs of one bucket; the first row counts these, under document 0."""
    keys = [np.frombuffer(p[0], np.uint8).reshape(-1, 6) for p in parts]
    full = np.zeros((sum(map(len, keys)), 8), np.uint8)
    full[:, :6] = np.concatenate(keys)
    n = np.concatenate([np.frombuffer(p[1], np.uint32) for p in parts]).astype(np.int64)
    docs = np.concatenate([np.repeat(np.frombuffer(p[2], np.int64), np.frombuffer(p[3], np.uint32)) for p in parts])
    order = np.argsort(full.view(np.uint64)[:, 0])
    n, docs = n[order], docs[order]
    found, starts = runs(full.view(np.uint64)[:, 0][order])
    sizes = np.diff(np.append(starts, len(n)))
    counts = np.stack([np.repeat(np.add.reduceat(np.where((docs & 1) == k, n, 0), starts), sizes) for k in (0, 1)])
    shared = np.flatnonzero(np.repeat(sizes > 1, sizes))
    gains = _gain(counts[:, shared], n[shared], (docs & 1)[shared], scale)
    pairs = int((found & np.uint64(1)).sum())
    first = np.array([[0.0, 0.0, 0.0, len(found) - pairs, pairs]])
    return np.append(0, docs[shared]), np.concatenate((first, np.pad(gains.T, ((0, 0), (0, 3)))))


def _parts(docs: np.ndarray, sums: np.ndarray, parts: int) -> pa.RecordBatch:
    """A row for each part of the documents, dealt out by their numbers."""
    part = (docs >> 1) % parts
    order = np.argsort(part, kind="stable")
    found, starts = runs(part[order])
    rows = [order[a:b] for a, b in zip(starts, np.append(starts[1:], len(order)))]
    return pa.RecordBatch.from_arrays([pa.array(found.astype(np.int32)), pa.array([docs[r].tobytes() for r in rows], pa.binary()),
                                       pa.array([sums[r].tobytes() for r in rows], pa.binary())], names=["part", "docs", "sums"])


def _unpacked(packed: DataFrame, scale: np.ndarray, parts: int) -> DataFrame:
    """Each document's ``target`` and ``background`` gains and ``size``; document 0 counts ``words`` and ``pairs``.

    One bucket is in memory at a time. A task adds up its documents before it
    sends them on, and they are added up again part by part.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, last, docs, sums = [], None, [], []

        def counted() -> Iterator[pa.RecordBatch]:
            if waiting:
                own, gains = _count_bucket(waiting, scale)
                docs.append(own)
                sums.append(gains)
                waiting.clear()
            docs[:], sums[:] = ([x] for x in summed(np.concatenate(docs), np.concatenate(sums))) if docs else ([], [])
            if docs and len(docs[0]) > BUCKET:
                yield _parts(docs.pop(), sums.pop(), parts)

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != last:
                    yield from counted()
                last = row[0]
                if row[1] is None:
                    docs.append(np.frombuffer(row[3], np.int64))
                    sums.append(np.pad(np.frombuffer(row[4]).reshape(3, -1).T, ((0, 0), (0, 2))))
                else:
                    waiting.append(row[1:])
        yield from counted()
        if docs:
            yield _parts(docs.pop(), sums.pop(), parts)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, docs, sums = None, [], []

        def added() -> Iterator[pa.RecordBatch]:
            if docs:
                own, total = summed(np.concatenate(docs), np.concatenate(sums))
                yield pa.RecordBatch.from_arrays([pa.array(own), *map(pa.array, total.T.copy())], names=["doc", "target", "background", "size", "words", "pairs"])
                docs.clear()
                sums.clear()

        for batch in batches:
            for part, own, total in zip(*(c.to_pylist() for c in batch.columns)):
                if part != last:
                    yield from added()
                last = part
                docs.append(np.frombuffer(own, np.int64))
                sums.append(np.frombuffer(total).reshape(-1, 5))
        yield from added()

    found = packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(count, "part int, docs binary, sums binary")
    return found.repartition("part").sortWithinPartitions("part").mapInArrow(
        add, "doc long, target double, background double, size double, words double, pairs double")


def score(docs: DataFrame, into: str, text: str = "text", wanted: str = "wanted") -> DataFrame:
    """Add column ``into``: ``n_words``, mean ``target_loss`` and ``background_loss``, and ``score``, their difference.

    Every document counts: in the target model where ``wanted`` is true, else in
    the background model. A document's own counts are left out of the model that
    it is in, else rare words would tell that model's documents from all others.
    Losses are in nats for each word, half of them for the word alone and half
    for the pair that it ends. A text without words has null losses; repeated
    rows each count and get equal losses; an empty table stays empty, and a
    column named ``into`` is replaced. A text of any length is taken whole.
    """
    ship_package(docs.sparkSession)
    own = [c for c in docs.columns if c != into]
    keyed = staged(docs.select(*own, _key(text, wanted).alias("_lm_key"), count_words(F.col(text)).alias("_lm_size")), "sided-documents")
    rows = keyed.where(F.col("_lm_size") > 0).select("_lm_key", text)
    frequent = _frequent(rows, text)
    counts, words = _counts(rows, frequent)
    total = int(words.sum())
    scale = np.where(words > 0, total / np.maximum(words, 1), 0.0)
    buckets = 1 + 2 * total // BUCKET
    gains = staged(_unpacked(_packed(rows, frequent, counts, scale, buckets), scale, buckets), "language-model-gains")
    different = gains.agg(F.sum("words"), F.sum("pairs")).first()
    kinds = [int((frequent & np.uint64(1) == k).sum()) + (different[k] or 0) for k in (0, 1)]
    # the loss of a word that neither model has seen
    unseen = float(np.mean([np.log((total + PRIOR * k) / PRIOR) for k in kinds])) if total else 0.0
    gains = gains.where("size > 0").select(*[F.col(c).alias(f"_lm_{c}") for c in ("doc", "target", "background")], F.col("size").alias("_lm_words"))
    target, background = (unseen - F.col(f"_lm_{m}") / (2 * F.col("_lm_words")) for m in ("target", "background"))
    found = keyed.join(gains.hint("merge"), F.col("_lm_key") == F.col("_lm_doc"), "left")
    return found.select(*[keyed[c] for c in own], F.struct(
        F.col("_lm_size").alias("n_words"), target.alias("target_loss"), background.alias("background_loss"),
        (target - background).alias("score")).alias(into))


def similarity_report(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document resembles those that are labelled as good and harmless.

    Labels grow with the documents, so they are never broadcast: both sides
    are always shuffled by id, whatever their size.
    """
    good = read(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) = 0").select("doc_id", F.lit(True).alias("wanted")).distinct()
    docs = read(spark, folder, "documents").select("doc_id", "text").join(good.hint("merge"), "doc_id", "left")
    return score(docs, "found").select("doc_id", "found.*")
