"""Duplicates, search, quality, placement, mixing and chats against brute force on rows made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from ledgerspark.llm import chat, components, mixing, near_duplicates, placement, quality, top_k


def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, "clash") for i, t, s in rows], "doc_id long, text string, source string, component_id string")


def near_texts():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = ["", None, "  \n", "one", "ONE", "one two"]
    for _ in range(12):
        base = rng.choices(vocabulary, k=rng.randint(5, 120))
        for _ in range(rng.randint(1, 9)):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    return texts


@pytest.mark.parametrize("group_shingles", [near_duplicates.GROUP_SHINGLES, 300])
def test_duplicate_groups_equal_brute_force(spark, group_shingles):
    texts = near_texts()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 2]) for i in range(len(words) - 1)} or ({tuple(words)} if words else set()))
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in product(range(len(texts)), repeat=2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                root[a] = root[b] = min(root[a], root[b])
    docs = documents(spark, [(i, t, None) for i, t in enumerate(texts)])
    found = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs, 2, group_shingles=group_shingles).collect()}
    assert {i: (r["n_shingles"], r["component_id"], r["kept"]) for i, r in found.items()} \
        == {i: (len(sets[i]), root[i], root[i] == i) for i in range(len(texts))}


def test_duplicates_of_empty_and_unnamed_rows(spark):
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0
    rows = near_duplicates.near_duplicates(documents(spark, [(None, "a b c", None), (1, "a b c", None), (1, "a b c", None)])).collect()
    assert sorted((r["doc_id"] or 0, r["component_id"] or 0, r["kept"]) for r in rows) == [(0, 0, True), (1, 1, True), (1, 1, True)]


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    roots = {r["node"]: r["root"] for r in components.connected_components(edges).collect()}
    assert roots == dict.fromkeys(range(61), 0) | {100: 100, 101: 100}


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-90, 90, (300, 8))
    vectors[40:60] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [1, None])]
    found = top_k.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<long>"), top_k.F.col("vec_id") % 50 == 0, pivots=6)
    expected = set()
    for query in range(0, 300, 50):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(300), -scores)) if i != query][:5]
        expected |= {(query, rank, int(i), int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found.collect()} == expected
    assert top_k.top_k(spark.createDataFrame([], "vec_id long, embedding array<long>"), top_k.F.lit(True)).count() == 0


def test_text_counts_equal_plain_counting():
    rng = random.Random(1)
    for text in ["", "a b", "x! #y\n\nx! #y\n z", " ".join(rng.choices("ab", k=60)), "é ü " * 9, "\n".join(["same line"] * 4)]:
        words = text.split()
        windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        covered = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.strip()]
        assert quality.text_counts(text.encode())[:5] == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))


def test_cutoffs_reject_bad_documents_and_are_certified(spark):
    good = " ".join(f"word{i}" for i in range(40))
    bad = " ".join(f"word{i}%%%" for i in range(40))
    rows = [(i, f"{bad if i % 4 == 0 else good} {i}", "en") for i in range(4_000)] + [(9_000, bad, "xx"), (9_001, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(4_000)], "doc_id long, quality int")
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(docs, labels).collect()}
    assert all(kept[i] == (i % 4 != 0) for i in range(4_000))
    assert kept[9_000] and not kept[9_001]  # nothing is certified for a stratum without labels
    assert abs(quality.binomial_tail(2, 10, 0.3) - 0.3827827864) < 1e-9


def test_a_few_hundred_good_documents_certify_a_cutoff(spark):
    # One stratum shares the chance of error between four rules: 349 good documents are enough, 348 are not.
    counts = ["20L AS n_words", "IF(id < 50, 20L, 0L) AS n_symbols", "0L AS n_dup_lines", "0L AS n_repeat_words", "0L AS n_exclamations", "1L AS n_lines"]
    for good, rules in ((349, ["symbols"]), (348, [])):
        docs = spark.range(50 + good)
        measured = docs.selectExpr("id AS doc_id", "'en' AS stratum", *counts)
        labels = docs.selectExpr("id AS doc_id", "int(id >= 50) AS quality")
        assert [r["rule"] for r in quality.certified_cutoffs(measured, labels).collect()] == rules


def test_shards_are_even_and_steady(spark):
    shards = [f"s{i}" for i in range(10)]
    before, after = placement.lookup_table(shards, 10_007), placement.lookup_table(shards[:-1], 10_007)
    sizes = Counter(before)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    assert sum(a != b for a, b in zip(before, after) if a != "s9") < 0.1 * 10_007
    docs = spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "doc_id long, shard string")
    placed = placement.place(docs, shards, table_size=10_007).collect()
    assert len(placed) == 3 and placed[0]["shard"] == placed[1]["shard"]


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(0, 80), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(900)] + [(5_000, None, "d"), (5_001, "x", "e")]
    found = mixing.mix_documents(documents(spark, rows)).collect()
    again = mixing.mix_documents(documents(spark, rows[::-1])).collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, again), key=str)
    sizes, taken, targets = defaultdict(int), defaultdict(int), {}
    for r in found:
        assert r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        targets[r["source"]] = r["target"]
    assert abs(sum(targets.values()) - sum(sizes.values())) < 1e-6
    for source, target in targets.items():
        assert target <= 3 * sizes[source] + 1e-9 and abs(taken[source] - target) <= 0.02 * target + 3
    # Sources below their limit share by weight: a 5, b 2, c 1, d 5, e 2, null 1.
    weights = {"a": 5, "b": 2, "c": 1, None: 1}
    levels = [targets[s] / w for s, w in weights.items() if targets[s] < 3 * sizes[s] - 1e-6]
    assert max(levels) - min(levels) < 1e-6
    assert mixing.mix_documents(documents(spark, [])).count() == 0
    assert mixing.repeat_documents(documents(spark, rows)).columns == documents(spark, rows).columns


def cheapest(roles):
    """Lowest repair cost by trying every path."""
    best = float("inf")
    for labels in product(chat.ROLES, repeat=len(roles)):
        state, cost = chat.START, 0
        for role, label in zip(roles, labels):
            options = [c for before, after, _, c in chat.moves(role) if (before, after) == (state, label)]
            state, cost = label, cost + min(options, default=float("inf"))
        best = min(best, cost)
    return best


def test_role_repair_is_cheapest(spark):
    rng = random.Random(4)
    for _ in range(60):
        roles = rng.choices(["system", "user", "assistant", "tool", None], k=rng.randint(1, 6))
        cost = sum(next(c for b, a, k, c in chat.moves(role) if (b, a, k) == step) for role, step in zip(roles, chat.repair(roles)))
        assert cost == cheapest(roles) == min(chat.crossing_costs(roles)[chat.START].values())


def test_a_conversation_over_many_partitions_is_repaired_as_one(spark):
    rng = random.Random(6)
    roles = rng.choices(["system", "user", "assistant"], k=600)
    # Chat turns made up for the test.
    rows = [(1, i, role, f"turn {i}") for i, role in enumerate(roles)] + [(2, None, None, None), (None, 0, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = chat.format_conversations(turns).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    long = sorted((r for r in found if r["conv_id"] == 1), key=lambda r: r["place"])
    assert len(found) == 602 and len({r["place"] >> 40 for r in long}) > 1 and [r["turn"] for r in long] == list(range(600))
    before, cost = chat.START, 0
    for r in long:
        cost += next(c for b, a, k, c in chat.moves(roles[r["turn"]]) if (b, a, k) == (before, r["role"], r["action"]))
        before = r["role"]
    assert cost == min(chat.crossing_costs(roles)[chat.START].values())
