"""License scans against a comparison of every block with every notice."""

import random
import re

from pyspark.sql import functions as F

from tidemark.llm.licenses import BLOCK, CONTAINED, NOTICES, PHRASES, find_licenses


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text):
    words = words_of(text)
    named = []
    for i in range(len(words)):
        named += [(label, i) for phrase, label in PHRASES.items() if words[i:i + len(phrase.split())] == phrase.split()]
    matches = {}
    for start in range(0, max(len(words) - BLOCK // 2, 1), BLOCK // 2):
        block = set(words[start:start + BLOCK])
        for label, notice in NOTICES:
            wanted = set(words_of(notice))
            share = len(wanted & block) / len(wanted)
            if share >= CONTAINED:
                matches[label] = max(share, matches.get(label, 0))
    return len(words), named, sorted(matches.items()), 1.0 if named else max(matches.values(), default=0.0)


def made_up_texts():
    """Texts that hold notices with some words left out, between ordinary words and words of other notices."""
    rng = random.Random(2)
    vocabulary = words_of(" ".join(t for _, t in NOTICES)) + ["übung", "naïve", "river", "stone"] * 40
    texts = [None, "", "...", "MIT License", "the MIT\nlicense, the mit license; Apache-License general PUBLIC license", "mit  licensed license"]
    for _ in range(300):
        words = [rng.choice(vocabulary) for _ in range(rng.choice([3, 30, 100, 400]))]
        for _ in range(rng.randint(0, 2)):
            notice = [w for w in rng.choice(NOTICES)[1].split() if rng.random() > rng.choice([0, 0.1, 0.2, 0.3])]
            at = rng.randrange(len(words))
            words[at:at] = notice
        texts.append(rng.choice([" ", ", ", "\n"]).join(words))
    return texts + texts[-30:]


def test_matches_equal_a_full_comparison(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id long, text string, label string")
    rows = find_licenses(docs, "found").collect()
    assert len(rows) == len(texts)
    matched = 0
    for r in rows:
        got = (r.found.n_words, [tuple(p) for p in r.found.named], [tuple(m) for m in r.found.matches], r.found.score)
        assert got == plain(texts[r.doc_id]), texts[r.doc_id]
        assert r.label == "kept" and r.text == texts[r.doc_id]
        matched += len(got[2])
    assert matched > 100


def test_an_empty_table_and_a_very_long_text(spark):
    docs = spark.createDataFrame([(None, "word " * 300_000 + NOTICES[4][1])], "doc_id long, text string")
    assert find_licenses(docs.where(F.lit(False)), "found").collect() == []
    found = find_licenses(docs, "found").first().found
    assert [tuple(m) for m in found.matches] == [("isc", 1.0)] and found.n_words == 300_000 + 20
