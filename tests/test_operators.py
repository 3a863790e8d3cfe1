"""Operators on small hand-made tables, checked against brute force."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import math
import random

import numpy as np
from pyspark.sql import functions as F

from taxilens.operators import aggregates, columns, filters, lookups
from taxilens.operators.calendar import date_spine, weekday_hour_grid


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_cast_columns_types_text_and_keeps_others(spark):
    df = spark.createDataFrame([(" 7", "1.5", "2015-01-02 03:04:05", "x"), ("7.0", "nan", "bad", None)],
                               "a string, b string, c string, d string")
    got = columns.cast_columns(df, {"a": "int", "b": "double", "c": "timestamp_ntz"}).collect()
    assert got[0]["a"] == 7 and got[0]["b"] == 1.5 and got[0]["c"] == dt.datetime(2015, 1, 2, 3, 4, 5)
    assert got[0]["d"] == "x"
    assert got[1]["a"] is None and math.isnan(got[1]["b"]) and got[1]["c"] is None


def test_records_from_lines_drops_short_and_unparsable_lines(spark):
    # Made-up raw lines: a good one, a short one, one with a bad number and one with a bad time.
    lines = spark.createDataFrame(
        [("a,2015-01-02 03:04:05,9,1.5",), ("a,2015-01-02 03:04:05",), ("a,2015-01-02 03:04:05,9,x",),
         ("a,2015-1-2 3:4:5.0,9,1",), ("a,2015-1-2 3:4:5,9,1,extra",)],
        "value string",
    )
    fields = {"t": (1, "strict_timestamp"), "n": (2, "int"), "x": (3, "double")}
    got = sorted(tuple(r) for r in filters.records_from_lines(lines, fields).collect())
    assert got == [(dt.datetime(2015, 1, 2, 3, 4, 5), 9, 1.0), (dt.datetime(2015, 1, 2, 3, 4, 5), 9, 1.5)]


def test_column_adding_operators(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ'2024-05-06 07:08:09' AS a, TIMESTAMP_NTZ'2024-05-06 07:38:39' AS b,"
        " 40.0 AS lat1, -74.0 AS lon1, 41.0 AS lat2, -74.0 AS lon2, '2024-5-6 7:8:9' AS s"
    )
    df = columns.with_hour(df, "a")
    df = columns.with_year(df, "a")
    df = columns.with_duration_minutes(df, "a", "b")
    df = columns.with_haversine_km(df, "lat1", "lon1", "lat2", "lon2")
    df = columns.with_timestamp_strict(df, "s", "strict")
    df = columns.with_timestamp(df, "s", "lenient")
    row = df.first()
    assert (row["hour"], row["year"], row["duration_min"]) == (7, 2024, 30.5)
    assert round(row["haversine_km"], 6) == 111.194927
    assert row["strict"] == row["lenient"] == dt.datetime(2024, 5, 6, 7, 8, 9)
    projected = columns.project_columns(df, when="a", km=F.round("haversine_km", 1))
    assert projected.columns == ["when", "km"] and projected.first()["km"] == 111.2


def test_mean_variants_treat_nulls_differently(spark):
    df = spark.createDataFrame([(1, 2.0), (1, None), (1, 4.0)], "k int, x double")
    assert aggregates.mean_by(df, ["k"], {"m": "x"}).first()["m"] == 3.0
    assert aggregates.sum_count_mean_by(df, ["k"], {"m": "x"}).first()["m"] == 2.0


def test_top_row_per_group_breaks_ties_and_ranks_nan_highest(spark):
    df = spark.createDataFrame(
        [(1, 5.0, 10.0), (1, 5.0, 3.0), (1, 4.0, 1.0), (2, float("nan"), 9.0), (2, 100.0, 1.0), (None, 1.0, 1.0)],
        "k int, d double, m double",
    )
    best = aggregates.top_row_per_group(df, ["k"], [F.col("d"), -F.col("m")], ["d", "m"])
    got = {r["k"]: (r["d"], r["m"]) for r in best.collect()}
    assert got[1] == (5.0, 3.0)
    assert math.isnan(got[2][0]) and got[2][1] == 9.0
    assert got[None] == (1.0, 1.0)


def test_exact_quantiles_match_numpy_with_a_hot_group(spark):
    rng = random.Random(5)
    rows = [("hot", float(rng.randint(0, 50))) for _ in range(3000)]
    rows += [("cold", float(rng.randint(0, 500)) / 7) for _ in range(37)] + [("one", 2.5), (None, 1.0), (None, 3.0)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    qs = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    got = {r["g"]: r for r in aggregates.exact_quantiles(df, ["g"], "v", qs, "n").collect()}
    for g in ("hot", "cold", "one", None):
        values = np.array([v for k, v in rows if k == g])
        assert got[g]["n"] == len(values)
        for name, q in qs.items():
            assert math.isclose(got[g][name], float(np.quantile(values, q)), rel_tol=1e-12, abs_tol=1e-12)


def test_ranked_within_and_sorting(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, 7), ("a", 3, 7), ("b", 4, 1)], "g string, id int, n int")
    ranked = aggregates.ranked_within(df, ["g"], [F.col("n").desc(), F.col("id")], 2)
    assert sorted((r["g"], r["rank"], r["id"]) for r in ranked.collect()) == [("a", 1, 2), ("a", 2, 3), ("b", 1, 4)]
    assert [r["id"] for r in aggregates.sort_by_measure(df, "n", "id").collect()] == [2, 3, 1, 4]
    assert [r["id"] for r in aggregates.top_k(df, [F.col("n").asc(), F.col("id")], 2).collect()] == [4, 1]


def test_lookup_joins_follow_sparks_size_threshold(spark):
    fact = spark.createDataFrame([(1,), (2,), (3,)], "k int")
    dim = spark.createDataFrame([(1, "x"), (2, "y")], "id bigint, name string")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = lookups.lookup_join(fact, dim, "k", "id", {"name": "name"})
        assert "BroadcastHashJoin" not in _plan(shuffled)
        assert sorted(tuple(r) for r in shuffled.collect()) == [(1, "x"), (2, "y")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def test_known_key_flag_keeps_every_fact_row(spark):
    fact = spark.createDataFrame([(1,), (1,), (9,), (None,)], "k int")
    dim = spark.createDataFrame([(1,), (1,), (2,)], "id bigint")
    flagged = lookups.known_key_flag(fact, dim, "k", "id", "known")
    assert sorted((r["k"] is None, r["k"] or 0, r["known"]) for r in flagged.collect()) == [
        (False, 1, True), (False, 1, True), (False, 9, False), (True, 0, False),
    ]


def test_calendar_grids(spark):
    assert date_spine(spark, 2024).count() == 366
    assert date_spine(spark, 2023).count() == 365
    grid = weekday_hour_grid(spark)
    assert grid.count() == 168 and grid.distinct().count() == 168


def test_lookups_read_from_csv_join_by_parsed_ids(spark):
    fact = spark.createDataFrame([(7,), (8,), (9,)], "k int")
    # A made-up lookup as read from CSV: every column text, one id padded, one not a number.
    dim = spark.createDataFrame([("07", "x"), (" 8", "y"), ("n/a", "z")], "id string, name string")
    joined = lookups.lookup_join(fact, dim, "k", "id", {"name": "name"})
    assert sorted(tuple(r) for r in joined.collect()) == [(7, "x"), (8, "y")]
    flagged = lookups.known_key_flag(fact, dim, "k", "id", "known")
    assert sorted(tuple(r) for r in flagged.collect()) == [(7, True), (8, True), (9, False)]
    assert sorted(r[0] for r in lookups.semi_join_known(fact, dim, "k", "id").collect()) == [7, 8]


def test_simple_filters(spark):
    df = spark.sql(
        "SELECT * FROM VALUES"
        " (TIMESTAMP_NTZ'2024-01-01 23:30:00', 'a', 'a', 0.0, 1.0, '0'),"
        " (TIMESTAMP_NTZ'2024-06-01 12:00:00', 'a', 'b', 1.0, 1.0, '0.0'),"
        " (TIMESTAMP_NTZ'2023-12-31 05:00:00', NULL, 'b', NULL, 2.0, NULL)"
        " AS t(ts, x, y, lat, lon, txt)"
    )
    assert filters.filter_year(df, "ts", 2024).count() == 2
    assert filters.filter_hour_band(df, "ts", 23, 6).count() == 2
    assert filters.filter_same_endpoints(df, "x", "y").count() == 1
    assert filters.filter_different_endpoints(df, "x", "y").count() == 1
    assert filters.filter_nonzero_coords(df, "lat", "lon").count() == 1
    assert filters.filter_text_sentinel(df, ["txt"]).count() == 1
    lines = spark.createDataFrame([("h",), ("x",), ("h",), ("",)], "value string")
    assert [r[0] for r in filters.drop_header_lines(lines, "h").collect()] == ["x", ""]


def test_count_sum_and_pair_aggregates(spark):
    df = spark.createDataFrame(
        [("a", "b", 0.1), ("a", "b", 0.2), ("b", "a", None), (None, "a", 0.3)], "o string, d string, x double"
    )
    pairs = {(r[0], r[1]): r[2] for r in aggregates.pair_counts(df, "o", "d").collect()}
    assert pairs == {("a", "b"): 2, ("b", "a"): 1, (None, "a"): 1}
    exact = {r[0]: r[1] for r in aggregates.sum_by(df, ["o"], {"s": "x"}).collect()}
    assert exact == {"a": 0.3, "b": None, None: 0.3}
    loose = {r[0]: r[1] for r in aggregates.sum_by(df, ["o"], {"s": "x"}, exact_cents=False).collect()}
    assert abs(loose["a"] - 0.3) < 1e-12
    counted = {r[0]: r[1] for r in aggregates.count_by(df, ["o"], "n").collect()}
    assert counted == {"a": 2, "b": 1, None: 1}
    totals = aggregates.with_grand_total(aggregates.count_by(df, ["o"], "n"), "n", "all")
    assert {r["all"] for r in totals.collect()} == {4}


def test_approx_quantiles_return_actual_values(spark):
    df = spark.createDataFrame([("g", float(v)) for v in range(1, 101)], "k string, v double")
    row = aggregates.approx_quantiles(df, ["k"], "v", {"p50": 0.5, "p90": 0.9}, count_name="n").first()
    assert row["n"] == 100 and row["p50"] in (50.0, 51.0) and row["p90"] in (90.0, 91.0)


def test_pagerank_on_a_made_up_graph_matches_an_exact_solve(spark):
    from taxilens.operators.graph import pagerank

    rng = random.Random(3)
    n = 30
    # Made-up weighted edges: nodes 25-27 are dangling, 28-29 form a closed pair, 24 is isolated.
    edges = [(a, b, float(rng.randint(1, 9))) for a in range(24) for b in range(24) if rng.random() < 0.2]
    edges += [(28, 29, 2.0), (29, 28, 1.0), (3, 28, 4.0), (5, 25, 1.0), (6, 26, 2.0), (7, 27, 3.0)]
    nodes = spark.createDataFrame([(i,) for i in range(n)], "id bigint")
    edge_df = spark.createDataFrame(edges, "src bigint, dst bigint, weight double")
    got = {r["id"]: r["pagerank"] for r in pagerank(nodes, edge_df).collect()}
    w = np.zeros((n, n))
    for a, b, x in edges:
        w[a, b] += x
    m = np.zeros((n, n))
    for a in range(n):
        m[:, a] = w[a] / w[a].sum() if w[a].sum() > 0 else 1.0 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * m, np.full(n, 0.15 / n))
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert all(abs(got[i] - exact[i]) <= 1e-6 * exact[i] for i in range(n))
