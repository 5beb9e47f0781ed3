"""Periodic runs against a plain search for every period."""

import hashlib
import random

from pyspark.sql import functions as F

from tidemark.llm.periodic import collapse_runs, run_report


def plain_runs(words):
    """Start, length and smallest period of all runs, from comparing every word with the one a period later."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q), q)
            i = max(j, i + 1)
    return sorted(((a, b - a, q) for (a, b), q in found.items()), key=lambda r: (r[0], r[2]))


def plain_row(text):
    words = "".join(" " if c in "\t\n\x0b\x0c\r" else c for c in text or "").split(" ")
    words = [w for w in words if w]
    runs = plain_runs(words)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return (len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            sha("".join(f"{a},{n},{p}\n" for a, n, p in runs)), sha(" ".join(w for i, w in enumerate(words) if i not in dropped)))


def made_up_texts():
    """Random texts of few different words with periodic stretches put in, and odd ones."""
    rng = random.Random(5)
    texts = [None, "", " \n", "a", "a a a a a", "a a a a a a", "x é é é \t" * 9, "a b " * 3000 + "c " * 500 + "a b " * 40]
    for _ in range(250):
        words = [rng.choice("abcde"[:rng.choice([1, 2, 3, 5])]) for _ in range(rng.choice([5, 20, 60, 200]))]
        for _ in range(rng.randint(0, 3)):
            a = rng.randrange(len(words))
            p, b = rng.randint(1, max(1, (len(words) - a) // 3)), rng.randint(a, len(words))
            for i in range(a, b):
                words[i] = words[a + (i - a) % p]
        texts.append(rng.choice([" ", "\n", " \r\n"]).join(words))
    return texts + texts[-40:]


def test_runs_equal_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:] for r in run_report(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert got[i] == plain_row(text), text


def test_collapsed_documents_keep_their_columns(spark):
    rows = [(1, "one  two\nthree", "x", 5), (2, "so " * 9 + "it goes", None, 6), (None, None, "y", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, period int")
    got = {r.doc_id: r for r in collapse_runs(docs).collect()}
    assert got[1].text == "one  two\nthree" and got[2].text == "so it goes" and got[None].text is None
    assert got[2].period == 6 and got[1].runs == "x"
    assert run_report(docs.where(F.lit(False))).collect() == []


def test_a_very_long_text(spark):
    text = "la " * 400_000 + " ".join(map(str, range(100_000)))
    row = run_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.n_runs, row.start, row.length, row.period) == (1, 0, 400_000, 1)
