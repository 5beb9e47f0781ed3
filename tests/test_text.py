"""Campaign text operators against plain-Python versions and hand-worked cases."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from tidemark.functions import text as tx
from tidemark.operators import text as ops
from tidemark.plans import campaigns as plans

# Published Porter2 examples: word and its stem.
STEMS = {
    "consign": "consign", "consigned": "consign", "consigning": "consign", "consignment": "consign",
    "consist": "consist", "consisted": "consist", "consistency": "consist", "consistent": "consist",
    "consistently": "consist", "consisting": "consist", "consists": "consist", "consolation": "consol",
    "consolations": "consol", "consolatory": "consolatori", "console": "consol", "consoled": "consol",
    "consoles": "consol", "consolidate": "consolid", "consolidated": "consolid", "consolidating": "consolid",
    "consoling": "consol", "consolingly": "consol", "consols": "consol", "consonant": "conson",
    "consort": "consort", "consorted": "consort", "consorting": "consort", "conspicuous": "conspicu",
    "conspicuously": "conspicu", "conspiracy": "conspiraci", "conspirator": "conspir", "conspirators": "conspir",
    "conspire": "conspir", "conspired": "conspir", "conspiring": "conspir", "constable": "constabl",
    "constables": "constabl", "constance": "constanc", "constancy": "constanc", "constant": "constant",
    "knack": "knack", "knackeries": "knackeri", "knacks": "knack", "knag": "knag", "knave": "knave",
    "knaves": "knave", "knavish": "knavish", "kneaded": "knead", "kneading": "knead", "knee": "knee",
    "kneel": "kneel", "kneeled": "kneel", "kneeling": "kneel", "kneels": "kneel", "knees": "knee",
    "knell": "knell", "knelt": "knelt", "knew": "knew", "knick": "knick", "knif": "knif", "knife": "knife",
    "knight": "knight", "knightly": "knight", "knights": "knight", "knit": "knit", "knits": "knit",
    "knitted": "knit", "knitting": "knit", "knives": "knive", "knob": "knob", "knobs": "knob",
    "generously": "generous", "running": "run", "happily": "happili", "caresses": "caress", "ponies": "poni",
    "ties": "tie", "cats": "cat", "agreed": "agre", "hopping": "hop", "skies": "sky", "dying": "die",
    "news": "news", "proceed": "proceed", "hackathons": "hackathon", "café": "café", "": "",
}


def _py_strip_html(s):
    if s is None:
        return None
    s = re.sub(r"(?s)<!--.*?-->", "", s)
    s = re.sub(r"(?is)<(script|style)\b[^>]*>.*?</\1\s*>", "", s)
    s = re.sub(r"<[a-zA-Z/!][^>]*>", "", s)

    def ent(m):
        g = m.group(0)
        if g.startswith("&#x") or g.startswith("&#X"):
            return chr(int(g[3:-1], 16))
        if g.startswith("&#"):
            return chr(int(g[2:-1]))
        return {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"'}[g]

    s = re.sub(r"&#[0-9]{1,7};|&#[xX][0-9a-fA-F]{1,6};|&(amp|lt|gt|quot);", ent, s)
    s = re.sub(r"^[\n\t\r]+|[\n\t\r]+$", "", s)
    return re.sub(r"[\n\t\r]", " ", s)


def test_strip_html_matches_python(spark, sf001):
    got = {r.campaign_id: r.body_text for r in plans.strip_html(spark, sf001).collect()}
    raw = {r.campaign_id: r.email_body for r in plans.campaigns(spark, sf001).collect()}
    assert got.keys() == raw.keys()
    for k, body in raw.items():
        assert got[k] == _py_strip_html(body), k


def test_strip_html_hand_cases(spark):
    rows = [
        ("\r\n<p>A &amp;lt; B</p><!-- gone --><script>x()</script>\tC&#233;&#x41;\n",),
        ("a < b and c>d <b>bold</b>",),
        (None,),
    ]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(tx.strip_html("t")).collect()]
    assert got == ["A &lt; B CéA", "a < b and c>d bold", None]


def test_clean_text_example(spark):
    stop = ops.english_stop_words(spark)
    df = spark.createDataFrame(
        [(1, "Hi Café 2018 x2y", None), (2, "the and of", "Dear <b>Running</b> dogs")],
        "campaign_id int, subject string, email_body string",
    )
    got = {r.campaign_id: r for r in ops.clean_texts(df, stop).collect()}
    assert got[1].clean_subject == "café  xy"
    assert got[1].clean_email == "text na"
    assert got[2].clean_subject == ""
    assert got[2].clean_email == "run dog"


def _py_subject(s, clean):
    if s is None:
        return None
    low = s.lower()
    words = s.split()
    caps = sum(1 for ch in s if ch.isupper())
    return {
        "len_subject": len(clean),
        "capitals": caps,
        "num_exclamation_marks": s.count("!"),
        "num_question_marks": s.count("?"),
        "ML": s.count("Machine Learning"),
        "hacks": s.count("Hackathon") + s.count("DataHack") + s.count("Hackathons"),
        "AI": s.count("A.I."),
        "num_punctuation": sum(s.count(c) for c in ".,;:"),
        "num_symbols": sum(s.count(c) for c in "*&$%"),
        "num_words": len(words),
        "num_unique_words": len(set(words)),
        "highlighter": int(bool(re.match(r"^[\[a-z]*\]", low))),
        "prize_money": int(bool(re.search(r"\binr|win|rs|prizes|prize\b", low))),
    }


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_subject_features_match_python(spark, request, which):
    base = request.getfixturevalue(which)
    feats = {r.campaign_id: r for r in plans.subject_features(spark, base).collect()}
    clean = {r.campaign_id: r.clean_subject for r in plans.clean_text(spark, base).collect()}
    for r in plans.campaigns(spark, base).collect():
        want = _py_subject(r.subject, clean[r.campaign_id])
        got = feats[r.campaign_id]
        if want is None:
            assert all(got[c] is None for c in ops.SUBJECT_FEATURES)
            continue
        for k, v in want.items():
            assert got[k] == v, (r.campaign_id, k, got[k], v)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_body_features_match_python(spark, request, which):
    base = request.getfixturevalue(which)
    feats = {r.campaign_id: r for r in plans.body_features(spark, base).collect()}
    clean = {r.campaign_id: r.clean_email for r in plans.clean_text(spark, base).collect()}
    for r in plans.campaigns(spark, base).collect():
        got = feats[r.campaign_id]
        b = r.email_body
        if b is None:
            assert all(got[c] is None for c in ops.BODY_FEATURES)
            continue
        words = b.split()
        assert got.len_email == len(clean[r.campaign_id])
        assert got.total_length_b == len(b)
        assert got.capitals_b == sum(1 for ch in b if ch.isupper())
        assert got.num_exclamation_marks_b == b.count("!")
        assert got.hacks_b == b.count("Hackathon") + b.count("DataHack") + b.count("Hackathons")
        assert got.num_punctuation_b == sum(b.count(c) for c in ".,;:")
        assert got.num_words_b == len(words)
        assert got.num_unique_words_b == len(set(words))


def test_subject_hand_cases(spark):
    df = spark.createDataFrame(
        [(1, "Hackathons", "x"), (2, "[new] a", "x"), (3, "[a b] c", "x"), (4, "two hours", "x"), (5, "!", "")],
        "campaign_id int, subject string, clean_subject string",
    )
    got = {r.campaign_id: r for r in ops.subject_features(df).collect()}
    assert got[1].hacks == 2
    assert [got[i].highlighter for i in (2, 3, 4)] == [1, 0, 0]
    assert [got[i].prize_money for i in (2, 3, 4)] == [0, 0, 1]
    assert got[5].caps_vs_length is None


def test_tfidf_hand_case(spark):
    docs = spark.createDataFrame([(1, ["aa", "bb"]), (2, ["aa", "cc"]), (3, ["aa", "cc", "dd"])], "id int, tokens array<string>")
    got = {(r.id, r.term): r.weight for r in ops.tfidf(docs, ["id"], "tokens", F.lit(True)).collect()}
    assert ("aa" not in {t for _, t in got})
    assert abs(got[(3, "cc")] - 0.6053) < 1e-4 and abs(got[(3, "dd")] - 0.7960) < 1e-4


def test_campaign_tfidf_matches_python(spark, sf001):
    stop = ops.english_stop_words(spark)
    cleaned = {r.campaign_id: r for r in plans.clean_text(spark, sf001, stop).collect()}
    got = {(r.campaign_id, r.field, r.term): (r.tf, r.weight) for r in plans.campaign_tfidf(spark, sf001).collect()}
    stopset = set(stop)
    for field, col, n_max in (("subject", "clean_subject", 3), ("body", "clean_email", 1)):
        docs = {}
        for cid, r in cleaned.items():
            if cid > 80:
                continue
            toks = [t for t in re.findall(r"[^\W]{2,}", r[col]) if t not in stopset]
            grams = [" ".join(toks[i:i + n]) for n in range(1, n_max + 1) for i in range(len(toks) - n + 1)]
            docs[cid] = grams
        train = [cid for cid in docs if cid <= 54]
        n = len(train)
        dfreq = {}
        for cid in train:
            for t in set(docs[cid]):
                dfreq[t] = dfreq.get(t, 0) + 1
        vocab = {t: math.log((1 + n) / (1 + d)) + 1 for t, d in dfreq.items() if d <= 0.95 * n}
        for cid, grams in docs.items():
            counts = {}
            for g in grams:
                if g in vocab:
                    counts[g] = counts.get(g, 0) + 1
            raw = {t: c * vocab[t] for t, c in counts.items()}
            norm = math.sqrt(sum(v * v for v in raw.values()))
            for t, v in raw.items():
                tf, w = got[(cid, field, t)]
                assert tf == counts[t] and abs(w - v / norm) < 1e-9
        assert sum(1 for k in got if k[1] == field) == sum(
            len({g for g in grams if g in vocab}) for grams in docs.values()
        )


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_csv_round_trip(spark, request, which):
    base = request.getfixturevalue(which)
    back = plans.campaigns_csv_scan(spark, base)
    orig = plans.campaigns(spark, base)
    assert back.schema == orig.schema
    assert back.exceptAll(orig).count() == 0 and orig.exceptAll(back).count() == 0
