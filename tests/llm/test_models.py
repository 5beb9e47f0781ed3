"""Language profiles, language models, URL filters and personal data."""

from __future__ import annotations

import itertools
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import language, lmscore, pii, urls

LETTERS = {"aa": "abcde ", "bb": "cdefg ", "cc": "пртуф "}


def texts(seed, n=60):
    rng = random.Random(seed)
    return [(i, "".join(rng.choices(LETTERS[k], k=rng.choice([60, 300]))), k) for i, k in enumerate(rng.choices(list(LETTERS), k=n))]


def test_language_on_held_out_texts(spark):
    learned = language.learn_profiles(spark.createDataFrame(texts(1) + [(0, None, "aa"), (0, "x", None)], "id int, text string, lang string"))
    odd = [(-1, None, None), (-2, "12 !?", None), (-3, "", None), (-4, "QQQ", None)]
    docs = spark.createDataFrame(texts(2) + odd, "id int, text string, lang string")
    got = language.identify(docs, learned, "found").collect()
    right = [r["found"]["lang"] == r["lang"] for r in got if r["id"] >= 0]
    assert sum(right) / len(right) > 0.95
    rest = {r["id"]: r["found"] for r in got if r["id"] < 0}
    assert [rest[i]["lang"] for i in (-1, -2, -3)] == ["und"] * 3 and rest[-4]["lang"] == "aa"
    assert all(0 <= r["found"]["score"] <= 1 for r in got)
    unlearned = language.identify(docs, learned.limit(0), "found")
    assert unlearned.where("found.lang <> 'und'").count() == 0


@pytest.mark.parametrize("frequent, bucket", [(50_000, 2_000_000), (2, 5), (0, 1)])
def test_losses_match_the_counts_of_all_other_documents(spark, monkeypatch, frequent, bucket):
    monkeypatch.setattr(lmscore, "FREQUENT", frequent)
    monkeypatch.setattr(lmscore, "BUCKET", bucket)
    monkeypatch.setattr(lmscore, "LEAST", 2)
    rows = [(0, "a b a\tb", True, 1), (1, "a b b a  c", False, 2), (2, "é", None, 3), (3, None, True, 4), (4, " ", False, 5),
            (5, "b a b", True, 6), (6, "a b b a  c", False, None), (7, "b a " * 300 + "zz", None, 8)]
    docs = spark.createDataFrame(rows, "id int, text string, wanted boolean, target_loss int")
    result = lmscore.score(docs, "found")
    assert result.columns == ["id", "text", "wanted", "target_loss", "found"]
    got = {r["id"]: r["found"] for r in result.collect()}
    words = lambda t: (t or "").split()
    grams = {"words": words, "pairs": lambda t: list(zip([None, *words(t)], words(t)))}
    sizes = {k: sum(len(words(t)) for _, t, w, _ in rows if bool(w) == k) for k in (True, False)}
    total = sum(sizes.values())

    def loss(i, k):
        losses = []
        for of in grams.values():
            different = len({g for _, t, _, _ in rows for g in of(t)})
            count = Counter(g for j, t, w, _ in rows for g in of(t) if j != i and bool(w) == k)
            losses += [-np.log((count[g] * total / sizes[k] + lmscore.PRIOR) / (total + lmscore.PRIOR * different)) for g in of(rows[i][1])]
        return np.mean(losses)

    for i in (0, 1, 2, 5, 6, 7):
        assert got[i]["n_words"] == len(words(rows[i][1]))
        assert got[i]["target_loss"] == pytest.approx(loss(i, True))
        assert got[i]["score"] == pytest.approx(loss(i, True) - loss(i, False))
    assert got[3]["score"] is None and got[4]["n_words"] == 0 and got[4]["score"] is None
    assert lmscore.score(docs.limit(0), "found").collect() == []


def test_word_order_tells_documents_apart(spark):
    rng = random.Random(5)
    # both sides have the same words, in pairs of opposite order
    rows = [(i, " ".join(rng.choice(["ab cd", "ef gh"] if i % 2 else ["cd ab", "gh ef"]) + " ." for _ in range(40)), i % 4 == 1) for i in range(80)]
    docs = spark.createDataFrame(rows, "id int, text string, wanted boolean")
    got = {r["id"]: r["found"]["score"] for r in lmscore.score(docs, "found").collect()}
    assert max(got[i] for i in got if i % 2) < min(got[i] for i in got if not i % 2)


URLS = {
    "HTTP://WWW.Example.ORG/es/1?q#f": ("www.example.org", "/es/1", "example.org/es/", "block"),
    "https://a.org/x": ("a.org", "/x", "org/", "allow"),
    "https://borg/x": ("borg", "/x", None, None),
    "x://b.com/de/?a=1": ("b.com", "/de/", "com/de/", "block"),
    "x://b.com?/de/": ("b.com", "", None, None),
    "no scheme": ("", "", None, None),
    None: ("", "", None, None),
}


def test_url_rules_and_model(spark):
    more = [(f"https://s{i}.net/{'bad' if i % 2 else 'good'}/{i}", i % 2) for i in range(60)]
    rows = spark.createDataFrame([(u, "mine") for u in (*URLS, *(u for u, _ in more))], "url string, suffix string")
    labels = spark.createDataFrame(more[:40], "url string, label int")
    got = {r["url"]: r for r in urls.judge(rows, labels=labels).collect()}
    for url, (host, path, rule, verdict) in URLS.items():
        r = got[url]
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule) and r["verdict"] in ([verdict] if verdict else ["allow", "block"])
        assert r["suffix"] == "mine"
    assert all(got[u]["verdict"] == ("block" if bad else "allow") for u, bad in more[40:])
    assert urls.judge(rows.limit(0)).count() == 0


def test_urls_are_judged_by_their_wording_where_no_path_is_known(spark):
    rng = random.Random(9)

    def made_up(n, noise):
        # digits in the path tell blocked URLs, and no two URLs share the first part of their path
        rows = []
        for _ in range(n):
            blocked, name = rng.random() < 0.5, "".join(rng.choices("abcdefgh", k=12))
            rows.append((f"x://host.net/{name}/{rng.randrange(10**6) if blocked else 'page'}", float(blocked != (rng.random() < noise))))
        return spark.createDataFrame(rows, "url string, label double")

    new = urls.judge(made_up(400, 0), rules=(), labels=made_up(1500, 0.15)).select("label", "verdict").collect()
    assert sum((r.verdict == "block") == (r.label == 1) for r in new) / len(new) > 0.9


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def plain_spans(text):
    def fits(kind, found):
        n = len(re.sub("[^0-9]", "", found))
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in found.split(".")),
                "card": 12 <= n <= 19 and pii.luhn(re.sub("[^0-9]", "", found)), "phone": 9 <= n <= 15}[kind]

    return sorted(((k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if fits(k, m[0])),
                  key=lambda s: (s[1], list(PATTERNS).index(s[0])))


def test_strict_spans_equal_the_plain_patterns():
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choices("a@.1 2+-b(3.)9", k=rng.randint(0, 40)))
        assert pii.strict_spans(text) == plain_spans(text)
    assert pii.strict_spans("1" * 200_000) == [] and pii.strict_spans("a" * 200_000) == []


def test_span_field_finds_the_best_division():
    rng = np.random.default_rng(1)
    field = pii.SpanField(rng.normal(size=(6, pii.FEATURES)), rng.normal(size=(6, 6)))
    features = rng.integers(0, 2, (5, pii.LONGEST, pii.FEATURES)).astype(float)
    scores = field.scores(features)

    def divisions(at=0):
        if at == 5:
            yield []
        for size, kind in itertools.product(range(1, min(pii.LONGEST, 5 - at) + 1), range(6)):
            if kind == 0 and size > 1:
                continue
            yield from ([(at, size, kind), *rest] for rest in divisions(at + size))

    def total(spans):
        kinds = [0, *(k for _, _, k in spans)]
        return sum(scores[a, s - 1, k] for a, s, k in spans) + sum(field.follows[x, y] for x, y in zip(kinds, kinds[1:]))

    every = list(divisions())
    assert field.best([features[:2], features[2:]], 5) == [s for s in max(every, key=total) if s[2]]
    assert np.logaddexp.reduce(field._forward(scores)[-1]) == pytest.approx(np.logaddexp.reduce([total(d) for d in every]))


def test_personal_data_adds_secrets(spark):
    rng = random.Random(9)
    secret = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    # made-up credentials and addresses
    rows = [(i, f'the word token = "{secret()}" and more text me{i}@mail.example or 10.0.0.{i} end') for i in range(60)] + [(-1, None), (-2, ""), (-3, "none 5 here")]
    rows += [(100 + i, f"chapter {i} has {i * 7} pages of text") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    field = pii.train(docs)
    got = {r["doc_id"]: r["found"] for r in pii.find_personal_data(docs, "found", field=field).collect()}
    assert got[-1] == got[-2] == got[-3] == got[107] == []
    for i, text in rows[:60]:
        assert [(s["kind"], s["strict"]) for s in got[i]] == [("secret", False), ("email", True), ("ip", True)]
        assert len(text[got[i][0]["start"]:got[i][0]["end"]]) == 40
    assert pii.train(docs.where(F.col("doc_id") == -3)) is None and pii.train(docs.limit(0)) is None


def test_secrets_without_digits_are_found(spark):
    rng = random.Random(4)
    word = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    # made-up credentials
    rows = [(i, f'set {rng.choice(["password", "api_key"])} = "{word(rng.randint(14, 30))}{i}" and then go on for {i} days') for i in range(80)]
    field = pii.train(spark.createDataFrame(rows, "id int, text string"))
    text = 'then password = "correcthorsebattery" is set'
    docs = spark.createDataFrame([(1, text), (2, "no secret: nothing is set here")], "id int, text string")
    got = {r["id"]: [(s["kind"], text[s["start"]:s["end"]]) for s in r["found"]] for r in pii.find_personal_data(docs, "found", field=field).collect()}
    assert got == {1: [("secret", "correcthorsebattery")], 2: []}


def test_rare_examples_are_learned_among_many_numbers(spark):
    # made-up credentials among plain numbers
    rows = [(i, " ".join(f"page {i * 50 + j} of the book" for j in range(50))) for i in range(400)]
    rows += [(1000 + i, f'the token = "{i}f09ab37c{i * 7919}d1e8" ends') for i in range(3)]
    field = pii.train(spark.createDataFrame(rows, "id int, text string"))
    text = 'a token = "77b1c09e5fa2d3" here'
    assert [(k, text[a:b]) for k, a, b in pii.added_spans(text, [], field)] == [("secret", "77b1c09e5fa2d3")]


def test_numbers_in_many_groups_are_whole_spans():
    # made-up numbers
    (_, spans), = pii._examples("call +33 6 12 34 56 78 now")
    assert spans == [(0, 1, 0), (1, 6, pii.KINDS.index("phone") + 1), (7, 1, 0)]
    assert not list(pii._examples("call +3 3 6 1 2 3 4 5 6 7 8 9 now"))
    assert pii.all_features("06 12 34 56 78", [(0, 2), (3, 5), (6, 8), (9, 11), (12, 14)])[0, 4].any()


def test_phone_numbers_in_pairs_are_found_whole_and_long_texts_in_time(spark):
    rng = random.Random(6)
    number = lambda: " ".join(str(rng.randint(100, 999)) for _ in range(3))
    # made-up phone numbers
    rows = [(i, f"please call +{rng.randint(1, 99)} {number()} before noon") for i in range(80)]
    rows += [(100 + i, f"about {i * 7} people and {i} dogs came") for i in range(80)]
    field = pii.train(spark.createDataFrame(rows, "id int, text string"))
    text = "please call 06 12 34 56 78 before noon"
    assert [(k, text[a:b]) for k, a, b in pii.added_spans(text, [], field)] == [("phone", "06 12 34 56 78")]

    addresses = " ".join(f"me{i}@mail.example" for i in range(20_000))
    began = time.monotonic()
    known = pii.strict_spans(addresses)
    assert len(known) == 20_000 and pii.added_spans(addresses, known, field) == []
    assert time.monotonic() - began < 20


def test_features_of_a_long_stretch_are_the_same_in_parts(monkeypatch):
    # made-up numbers
    text = "call +33 6 12 34 56 78 or me@mail.example or 4111 1111 1111 1111 or 10.0.0.1 or key=ab12 end 5"
    tokens = [m.span() for m in re.finditer(r"\S+", text)]
    whole = pii.all_features(text, tokens)
    monkeypatch.setattr(pii, "AT_ONCE", 4)
    assert np.array_equal(np.concatenate(list(pii._parts(text, tokens))), whole)
    card = next(i for i, (a, _) in enumerate(tokens) if text[a:].startswith("4111"))
    assert whole[card, 3, 14] == 1 and whole[card, 2, 14] == 0
