"""Winnowing against a direct search of every window."""

import random

import numpy as np
from pyspark.sql import functions as F

from taxilens.llm.fingerprints import BASE, as_text, likeness, winnow, with_fingerprints
from taxilens.llm.words import U64, mixed


def every_window(text, gram, window):
    """Marks found by looking at each window in turn."""
    counted = [(i, ord(c.lower() if c.isascii() else c)) for i, c in enumerate(text) if c > " "]
    if not counted:
        return []
    gram = min(gram, len(counted))
    grams = []
    for i in range(len(counted) - gram + 1):
        value = 0
        for _, point in counted[i : i + gram]:
            value = (value * BASE + point) % 2**64
        grams.append((int(mixed(np.array([value], U64))[0]) >> 32, i))
    window = min(window, len(grams))
    picked = {min(grams[i : i + window], key=lambda g: (g[0], -g[1])) for i in range(len(grams) - window + 1)}
    return sorted((counted[i][0], value) for value, i in picked)


def test_equals_looking_at_every_window():
    rng = random.Random(1)
    for _ in range(150):
        text = "".join(rng.choices("abAB é\n😀", k=rng.randrange(80)))
        gram, window = rng.randint(1, 9), rng.randint(1, 12)
        positions, hashes = winnow(text, gram, window)
        assert list(zip(positions.tolist(), hashes.tolist(), strict=True)) == every_window(text, gram, window)


def test_shared_passages_share_a_mark():
    rng = random.Random(2)
    text = lambda n: "".join(rng.choices("abcdefghij", k=n))
    for _ in range(100):
        passage = text(12 + 24 - 1)
        one, two = (winnow(text(rng.randrange(200)) + passage + text(rng.randrange(200)), 12, 24) for _ in range(2))
        assert set(one[1].tolist()) & set(two[1].tolist())


def test_columns_stay_and_odd_texts(spark):
    rows = [(1, "same words here", "same words here"), (2, None, ""), (3, "x", None), (4, "ab" * 100_000, "ab")]
    docs = spark.createDataFrame(rows, "positions long, text string, other string")
    marked = with_fingerprints(docs, "text", "other").withColumn("near", likeness("text", "other"))
    found = {r.positions: r for r in marked.withColumn("shown", as_text("text")).collect()}
    assert found[1].text == found[1].other and found[1].near == 1 and found[1].shown.startswith(f"{found[1].text.positions[0]}:")
    assert found[2].near == 1 and found[3].near == 0 and found[2].shown == ""
    assert with_fingerprints(docs.where(F.lit(False)), "text").count() == 0
