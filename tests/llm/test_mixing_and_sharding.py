"""Budgets of sources and sizes of shards."""

from __future__ import annotations

from collections import Counter, defaultdict

from tidemark.llm import mixing, sharding


def share(sizes, weights=(5, 2, 1), most=3):
    """Targets by sharing out the excess again and again."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    target, open_ = {}, set(sizes)
    while open_:
        left = sum(sizes.values()) - sum(target.values())
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        target |= {s: most * sizes[s] if full else level * weight[s] for s in full or open_}
        open_ -= full or open_
    return target


def test_targets(spark):
    for sizes in ({"a": 10, "b": 1000, "c": 500, None: 40}, {"a": 1}, {"a": 0, "b": 5}, {"a": 5, "b": 5, "c": 900, "d": 3, "é": 7}):
        rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        got = {r["source"]: round(r["target"], 6) for r in mixing.targets(rows).collect()}
        assert got == {s: round(t, 6) for s, t in share(sizes).items()}


def docs_of(spark):
    rows = [(i, "w " * (1 + i % 7), ["hot", "hot", "b", None][i % 4]) for i in range(400)]
    rows += [(1, None, "b"), (1, None, "b"), (None, "a b c", "tiny"), (None, "", "tiny")]
    return spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, source string, key int, size int")


def test_mix_meets_targets(spark):
    docs = docs_of(spark)
    words = defaultdict(int)
    for r in docs.collect():
        words[r["source"]] += len((r["text"] or "").split())
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    taken = defaultdict(int)
    for r in rows:
        taken[r["source"]] += len((r["text"] or "").split())
    for source, target in share(dict(words)).items():
        assert abs(taken[source] - target) <= 4, source
    assert max(Counter((r["doc_id"], r["source"]) for r in rows if r["doc_id"] != 1 and r["doc_id"] is not None).values()) <= 3
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_shards_are_even_contiguous_and_gapless(spark):
    rows = [(i, 10 + i % 90, i % 13) for i in range(1000)] + [(None, 50, 1), (None, 50, 1), (7, 17, 7)]
    placed = sharding.place(spark.createDataFrame(rows, "doc_id long, size long, text_crc32 long"), 8).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in placed) == Counter(rows)
    order = sorted(placed, key=lambda r: (r["shard"], r["slot"]))
    ids = [-1 if r["doc_id"] is None else r["doc_id"] for r in order]
    assert ids == sorted(ids)
    size, slots = Counter(), defaultdict(list)
    for r in order:
        size[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(s == list(range(len(s))) for s in slots.values())
    assert len(size) == 8 and max(size.values()) - min(size.values()) <= 200


def test_documents_get_the_shards_of_the_sizes(spark):
    docs = docs_of(spark).dropDuplicates(["doc_id"])
    got = sharding.shard_documents(docs, 5)
    assert got.columns == [*docs.columns, "shard"]
    assert Counter(r["shard"] for r in got.collect()).keys() == set(range(5))
    assert sharding.shard_documents(docs.limit(0), 5).count() == 0
