"""Language identification by rank-order profiles.

A profile lists a language's most frequent letter n-grams (one to three
letters, with word boundaries) by rank. A document's own most frequent n-grams
are compared with each profile by the out-of-place distance: the sum of the
differences in rank, an n-gram that a profile lacks counting as far as can be.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import read
from tidemark.llm.grams import letters, pieces, points, runs, summed
from tidemark.session import ship_package

#: N-grams in a language's profile, and the most that a document is compared by.
PROFILE = 400
UNKNOWN = "und"
_BITS = 40


def text_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the letter n-grams of all texts in a row, each with the index of its text."""
    found, sizes = points(texts)
    found = letters()[found]
    text = np.repeat(np.arange(len(sizes)), sizes)
    # a boundary before each text, and one boundary for each run of other characters
    breaks = np.concatenate(([0], np.cumsum(sizes)[:-1]))[sizes > 0]
    found, text = np.insert(found, breaks, 0), np.insert(text, breaks, text[breaks] if len(text) else [])
    keep = np.ones(len(found), bool)
    keep[1:] = (found[1:] != 0) | (found[:-1] != 0) | (text[1:] != text[:-1])
    found, text = np.append(found[keep].astype(np.uint64), np.uint64(0)), np.append(text[keep], -1)
    one, two, three = found, found[:-1] << np.uint64(21) | found[1:], None
    three = two[:-1] << np.uint64(21) | found[2:]
    same = text[:-1] == text[1:]
    chosen = (
        (one, one != 0),
        (two, same & (two != 0)),
        (three, (found[1:-1] != 0) & (text[:-2] == text[1:-1])),
    )
    mixed = [(g[ok] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n)) >> np.uint64(64 - _BITS) for n, (g, ok) in enumerate(chosen)]
    return np.concatenate(mixed).astype(np.int64), np.concatenate([text[:len(ok)][ok] for _, ok in chosen])


def learn_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE) -> DataFrame:
    """Rows of ``lang``, ``gram`` (a hash) and ``place`` (0 for the most frequent).

    Counts cover all rows with a text and a language. N-grams are counted per
    task before the shuffle, so it carries counts, not texts.
    """
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column(1).dictionary_encode()
            label = names.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            parts = []
            for a, b in pieces(batch.column(0)):
                grams, at = text_grams(batch.column(0).slice(a, b - a))
                keys, starts = runs(np.sort(label[a + at] << _BITS | grams))
                parts.append((keys, np.diff(np.append(starts, len(grams)))))
            if parts:
                keys, n = summed(*(np.concatenate(x) for x in zip(*parts)))
                yield pa.RecordBatch.from_arrays(
                    [names.dictionary.take(pa.array(keys >> _BITS)), pa.array(keys & ((1 << _BITS) - 1)), pa.array(n)],
                    names=["lang", "gram", "n"])

    known = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text), F.col(lang).cast("string"))
    counts = known.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram")) - 1
    return counts.withColumn("place", place).where(F.col("place") < size).select("lang", "gram", "place")


def _ranked(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, n-gram and rank of each text's ``PROFILE`` most frequent n-grams."""
    grams, at = text_grams(texts)
    # pieces hold few enough texts for their index to fit above the hash
    keys, starts = runs(np.sort(at << _BITS | grams))
    n = np.diff(np.append(starts, len(grams)))
    text = keys >> _BITS
    order = np.lexsort((keys, -n, text))
    text = text[order]
    _, first = runs(text)
    rank = np.arange(len(text)) - np.repeat(first, np.diff(np.append(first, len(text))))
    top = rank < PROFILE
    return text[top], (keys[order] & ((1 << _BITS) - 1))[top], rank[top]


def _classifier(langs: list[str], grams: np.ndarray, places: np.ndarray):
    """``places``: for each profile n-gram its rank in each language, ``PROFILE`` where it is missing."""

    @F.arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            best, score = np.full(len(batch), -1), np.zeros(len(batch))
            for a, b in pieces(batch) if langs else ():
                text, gram, rank = _ranked(batch.slice(a, b - a))
                if not len(text):
                    continue
                i = np.minimum(np.searchsorted(grams, gram), len(grams) - 1)
                there = np.where((grams[i] == gram)[:, None], places[i], PROFILE)
                off = np.where(there < PROFILE, np.abs(there - rank[:, None]), PROFILE)
                found, starts = runs(text)
                total = np.add.reduceat(off, starts, axis=0)
                most = PROFILE * np.diff(np.append(starts, len(text)))
                best[a + found] = total.argmin(axis=1)
                score[a + found] = 1 - total.min(axis=1) / most
            names = pa.array([langs[i] if i >= 0 else UNKNOWN for i in best], pa.string())
            yield pa.StructArray.from_arrays([names, pa.array(score)], names=["lang", "score"])

    return predict


def identify(docs: DataFrame, profiles: DataFrame, into: str, text: str = "text") -> DataFrame:
    """Add column ``into``: a struct of ``lang`` and ``score`` (0 to 1, higher for closer profiles).

    A text that is null or has no letter gets ``und`` and 0, and so does every
    text where no language was learned. Equal distances go to the language
    that comes first by name. Profiles have ``PROFILE`` rows a language, so
    they are small enough to go to every task.
    """
    ship_package(docs.sparkSession)
    rows = profiles.collect()
    langs = sorted({r["lang"] for r in rows})
    grams = np.array(sorted({r["gram"] for r in rows}), np.int64)
    places = np.full((len(grams), len(langs)), PROFILE, np.int64)
    for r in rows:
        places[np.searchsorted(grams, r["gram"]), langs.index(r["lang"])] = r["place"]
    return docs.withColumn(into, _classifier(langs, grams, places)(F.col(text)))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them.

    A quarter of the documents, by a checksum of the id, is held out from
    learning, so that accuracy can be measured on it.
    """
    docs = read(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    found = identify(docs.select("doc_id", "text"), learn_profiles(docs.where(~held_out)), "found")
    return found.select("doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")
