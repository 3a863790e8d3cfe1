"""Budgets and targets of source mixing."""

import random
from collections import defaultdict
from itertools import product

from taxilens.llm.mixing import fit_budget, mix_sources, source_targets


def test_small_budgets_are_met_as_well_as_possible():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randint(0, 30): rng.randint(1, 3) for _ in range(5)}
        budget = rng.randint(0, sum(s * n for s, n in counts.items()))
        taken = fit_budget(counts, budget)
        assert all(0 <= taken[s] <= n for s, n in counts.items())
        gap = budget - sum(s * n for s, n in taken.items())
        even = {s: n * budget // max(1, sum(a * b for a, b in counts.items())) for s, n in counts.items()}
        best = min(
            budget - total
            for choice in product(*(range(even[s], n + 1) for s, n in counts.items()))
            if (total := sum(s * k for s, k in zip(counts, choice, strict=True))) <= budget
        )
        assert gap == best


def test_targets_respect_caps_and_add_up():
    assert source_targets([100, 10, 1000], [5, 2, 1]) == [300, 30, 780]
    assert source_targets([], []) == [] and source_targets([0, 0], [5, 2]) == [0, 0]
    rng = random.Random(4)
    for _ in range(100):
        sizes = [rng.randint(1, 1000) for _ in range(rng.randint(1, 12))]
        targets = source_targets(sizes, [(5, 2, 1)[i % 3] for i in range(len(sizes))])
        assert abs(sum(targets) - sum(sizes)) < 1e-6 and all(t <= 3 * s + 1e-9 for t, s in zip(targets, sizes, strict=True))


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * rng.randint(0, 40)), rng.choice(["b", "a", "é", None, "c"])) for i in range(600)]
    rows += [(1000, None, "a"), (1001, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = {r.doc_id: r for r in mix_sources(docs).collect()}
    again = {r.doc_id: r.times for r in mix_sources(docs.repartition(5)).collect()}
    assert {d: r.times for d, r in first.items()} == again and len(first) == len(rows)
    taken, target = defaultdict(int), {}
    for doc_id, text, source in rows:
        r = first[doc_id]
        assert r.size == len((text or "").split()) and 0 <= r.times <= 3
        taken[source] += r.times * r.size
        target[source] = r.target
    assert all(abs(taken[s] - target[s]) <= 2 for s in target)
    assert abs(target["a"] / target["b"] - 5 / 2) < 0.01 or target["a"] == 3 * first[1000].source_size


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
