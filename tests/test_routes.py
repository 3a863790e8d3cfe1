"""As-of joins and cheapest paths, compared with plain loops on made-up rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest
from taxilens.operators.asof import latest_before

START = datetime(2015, 3, 7)


@pytest.mark.parametrize("slot_seconds", [60, 3600, 10**9])
def test_latest_event_before_each_row(spark, slot_seconds):
    rng = random.Random(slot_seconds)
    moment = lambda: START + timedelta(seconds=rng.randrange(20_000)) if rng.random() > 0.05 else None
    key = lambda: rng.choice(["a", "a", "a", "b", None])
    rows = [(key(), moment(), rng.randrange(3)) for _ in range(300)]
    rows += rows[:20] + [("only here", START, 0)]
    events = [(key(), moment()) for _ in range(60)]
    events += events[:10] + [(k, t) for k, t, _ in rows[:10]]
    found = latest_before(
        spark.createDataFrame(rows, "k string, t timestamp_ntz, slot int"),
        spark.createDataFrame(events, "k string, seen timestamp_ntz"),
        ["k"],
        "t",
        "seen",
        slot_seconds,
    )
    earlier = lambda k, t: max((s for e, s in events if k and t and s and e == k and s < t), default=None)
    assert found.columns == ["k", "t", "slot", "seen"]
    assert Counter(map(tuple, found.collect())) == Counter((k, t, n, earlier(k, t)) for k, t, n in rows)
