"""Operators on whole collections (shared conversation beginnings, centroids,
source mixes) against direct computations. All rows are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

from volscope.llm.centroids import cluster_vectors
from volscope.llm.conversation_trie import prefix_nodes, turn_codes
from volscope.llm.mixing import mix_sources

TURNS = "conv_id long, turn long, role string, text string, key string"


def made_up_turns() -> list[tuple]:
    """Chats that often begin alike; turns can be null, repeated or tied."""
    rnd, rows = random.Random(3), []
    for c in range(120):
        for t in range(rnd.randint(1, 6)):
            text = rnd.choice(["hi", "héllo", "", None]) if rnd.random() < 0.9 else f"only {c}"
            rows.append((c, t if rnd.random() < 0.95 else None, rnd.choice(["user", None]), text, "clash"))
    rows += [(200 + i, 0, "user", "hi", "x") for i in range(60)]
    return rows + [(300, 1, "user", "b", "x"), (300, 1, "user", "a", "x"), (300, 1, "user", "a", "x")]


def direct_nodes(turns: list[tuple]) -> list[tuple]:
    found = defaultdict(list)
    for c, t, role, text, _ in turns:
        found[c].append((t is not None, t or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c, rows in found.items():
        path = tuple(r[2:] for r in sorted(rows))
        ends[path].append(c)
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for p, m in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(m) - 1) * len(p[-1][1]) if p else 0
    return [
        (min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
         sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest())
        for p, m in members.items()
    ]


@pytest.mark.parametrize("shard_turns", [1, 40, 1 << 19])
def test_shared_beginnings_equal_direct_counts_however_they_are_cut(spark, shard_turns):
    turns = made_up_turns()
    codes = turn_codes(spark.createDataFrame(turns, TURNS).repartition(5))
    assert Counter(map(tuple, prefix_nodes(codes, shard_turns).collect())) == Counter(direct_nodes(turns))


def test_conversations_without_turns_belong_to_the_root(spark):
    codes = spark.createDataFrame([(7, []), (8, None), (None, [])], "conv_id long, codes array<binary>")
    nothing = sha256(b"7,8").hexdigest()
    assert [tuple(r) for r in prefix_nodes(codes).collect()] == [(7, 0, None, 2, 0, 1, 0, nothing)]
    assert prefix_nodes(codes.where("conv_id > 8")).count() == 0


def made_up_vectors(size: int) -> list[tuple]:
    rnd = random.Random(5)
    rows = [(i, [rnd.gauss(i % 5, 0.3) for _ in range(size)], "clash") for i in range(300)]
    rows += [(300 + i, [1.0] * size, "same") for i in range(100)]
    bad = [None, [], [1.0] * (size - 1), [None] + [1.0] * (size - 1), [math.nan] * size, [math.inf] * size]
    return rows + [(500 + i, v, None) for i, v in enumerate(bad)]


def test_clusters_equal_a_direct_search(spark):
    size, k, rows = 12, 7, made_up_vectors(12)
    x = {i: [math.floor(64 * c) for c in v] for i, v, _ in rows if i < 500}
    middle = [x[i] for i in sorted(x, key=lambda i: sha256(f"1:{i}".encode()).hexdigest())[:k]]

    def best(v: list[int]) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, m)), c) for c, m in enumerate(middle))

    for _ in range(3):
        groups = defaultdict(list)
        for v in x.values():
            groups[best(v)[1]].append(v)
        middle = [[sum(c) // len(groups[i]) for c in zip(*groups[i])] if groups[i] else m for i, m in enumerate(middle)]
    want = {i: best(v) for i, v in x.items()}
    inertia = Counter()
    for d, c in want.values():
        inertia[c] += d
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string").repartition(4)
    found = cluster_vectors(vectors, k=k, size=size).collect()
    assert {r["vec_id"]: (r["distance"], r["cluster"]) for r in found} == want
    for r in found:
        assert (r["cluster_inertia"], r["inertia"]) == (inertia[r["cluster"]], sum(inertia.values()))
        assert r["centroid_sha256"] == sha256(",".join(map(str, middle[r["cluster"]])).encode()).hexdigest()
    assert cluster_vectors(vectors.where("vec_id >= 500"), size=size).count() == 0
    assert cluster_vectors(vectors.where("vec_id < 3"), size=size).count() == 3


def dealt(sizes: dict, share: float, most: int) -> dict:
    """Targets by dealing out what is above a source's top again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        left = share * sum(sizes.values()) - sum(most * sizes[s] for s in full)
        open_ = [s for s in names if s not in full]
        target = {s: most * sizes[s] if s in full else left * weight[s] / sum(weight[o] for o in open_) for s in names}
        above = {s for s in open_ if target[s] >= most * sizes[s]}
        if not above:
            return target
        full |= above


def test_sources_give_their_targets_to_the_word(spark):
    rnd = random.Random(6)
    texts = [None, "", " \t\n"] + [" ".join("w" * rnd.randint(1, 9) for _ in range(rnd.randint(1, 90))) for _ in range(400)]
    source = [rnd.choice(["web", "web", "web", "web", "Web", "bücher", "code", "", None]) for _ in texts]
    rows = [(i, t, s, 1.5) for i, (t, s) in enumerate(zip(texts, source))] + [(900, "", "empty", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, target double").repartition(6)
    found = mix_sources(docs).collect()
    assert sorted(map(tuple, mix_sources(docs.repartition(3)).collect()), key=str) == sorted(map(tuple, found), key=str)
    size, taken = Counter(), Counter()
    for r in found:
        words = len(re.findall(r"[^\x20\x09-\x0D]+", rows[r["doc_id"]][1] or "")) if r["doc_id"] < 900 else 0
        assert r["size"] == words and 0 <= r["taken"] <= 2 * words
        size[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    want = dealt(size, 1.5, 2)
    assert len(found) == len(rows)
    for r in found:
        assert r["source_size"] == size[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
        assert abs(taken[r["source"]] - r["target"]) <= 0.5
    # At most one document of a source is cut.
    partly = Counter(r["source"] for r in found if r["taken"] % max(r["size"], 1))
    assert set(partly.values()) <= {1}
    assert mix_sources(docs.where("doc_id < 3")).where("taken > 0").count() == 0
    assert mix_sources(docs.where("doc_id < 0")).count() == 0
