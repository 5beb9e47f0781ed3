"""Near duplicates, components and benchmark passages against brute force."""

from __future__ import annotations

import random
import re

import xxhash
from pyspark.sql import functions as F

from tidemark.llm import decontaminate, simhash
from tidemark.llm.components import components


def groups(nodes, linked):
    """The smallest node reachable from each, by repeated passes."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_components(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(5, 5), (300, 300), (7, 6)]
    links += [(rng.randrange(400, 500), rng.randrange(400, 500)) for _ in range(60)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups({n for x in links for n in x}, links)
    assert got == {n: c for n, c in want.items() if any(n in x and x[0] != x[1] for x in links)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("", "One", "one two", "A b c d", "é ß x " * 50, "w" * 9999):
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i:i + 3]).encode(), 42) for i in range(max(len(w) - 2, 1))] if w else []
        want = sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text.encode()) % 2**64 == want


def near_prints(seed, n):
    """Fingerprints in clusters, many of them exactly three or four bits apart."""
    rng = random.Random(seed)
    out = [0, 7, 15, 2**64 - 1]
    for _ in range(n):
        base = rng.choice(out) if rng.random() < 0.8 else rng.getrandbits(64)
        out.append(base ^ sum(1 << k for k in rng.sample(range(64), rng.choice([1, 3, 3, 4, 6]))))
    return [x - 2**64 if x >= 2**63 else x for x in out]


def check_groups(spark, prints):
    rows = spark.createDataFrame(list(enumerate(prints)), "id long, print long")
    got = {r["id"]: r["component_id"] for r in simhash.near_groups(rows, "id").collect()}
    linked = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if ((a ^ b) % 2**64).bit_count() <= 3]
    assert got == groups(range(len(prints)), linked)


def test_near_groups_lose_no_link(spark):
    check_groups(spark, near_prints(1, 400) + near_prints(1, 20))


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET", 10)
    check_groups(spark, near_prints(2, 250))


def test_one_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(200))
    rows = [(3, text), (2, text), (2, text), (None, text), (5, None), (6, ""), (9, "something else entirely here")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, print int")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [2, 5, 9]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


ITEM = "Alpha beta, gamma delta; epsilon zeta eta theta iota kappa lambda mu"


def test_benchmark_passages(spark):
    bench = spark.createDataFrame([(1, ITEM), (1, ITEM), (2, "Short one?"), (3, None), (None, "ünï cödé"), (4, " ...")], "item_id long, text string")
    docs = spark.createDataFrame([
        (0, f"é intro {ITEM.upper()} end"), (1, "alpha beta gamma delta epsilon zeta eta theta iota"), (2, "a SHORT\n\none b short one"),
        (3, None), (4, ""), (5, "shorts one"), (6, "x ünï-cödé"), (7, "alphabeta " * 20_000)], "doc_id long, text string")
    want = {0: (["1"], 12), 1: ([], 0), 2: (["2"], 4), 3: ([], 0), 4: ([], 0), 5: ([], 0), 6: (["null"], 2), 7: ([], 0)}
    for block in (decontaminate.AUTOMATON_BYTES, 40):
        found = decontaminate.find_items(docs, bench, "found", block_bytes=block).withColumn("hit", decontaminate.hit_words(F.col("found")))
        rows = {r["doc_id"]: r for r in found.collect()}
        assert {i: (r["found"]["items"], r["hit"]) for i, r in rows.items()} == want
        run = rows[0]["found"]["runs"][0]
        assert rows[0]["text"][run["start"]:run["end"]] == ITEM.upper()
    assert sorted(r["doc_id"] for r in decontaminate.drop_contaminated(docs, bench).collect()) == [1, 3, 4, 5, 7]
    assert decontaminate.drop_contaminated(docs, bench.limit(0)).count() == 8
