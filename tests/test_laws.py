"""Laws the questions obey, and the error bounds of approximate answers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from taxilens.functions.geo import on_earth
from taxilens.plans import calendar, coordinates, models, quality, zones
from taxilens.schemas import ZONE_TRIP_COLUMNS
from taxilens.sources.tables import read_table
from tests.conftest import scale_dir


def _same_multiset(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_results_do_not_depend_on_partitioning(spark, small_dir):
    geo = read_table(spark, small_dir, "geo_trips")
    trips = read_table(spark, small_dir, "zone_trips")
    lookup = read_table(spark, small_dir, "zones")
    for parts in (1, 13):
        assert _same_multiset(
            coordinates.hourly_pickup_centroid(geo.repartition(parts)).select(
                "hour", F.round("avg_latitude", 9), F.round("avg_longitude", 9)
            ),
            coordinates.hourly_pickup_centroid(geo).select(
                "hour", F.round("avg_latitude", 9), F.round("avg_longitude", 9)
            ),
        )
        assert _same_multiset(
            zones.revenue_by_pickup_borough(trips.repartition(parts), lookup),
            zones.revenue_by_pickup_borough(trips, lookup),
        )


def test_sql_and_dataframe_versions_agree(spark, small_dir):
    trips = read_table(spark, small_dir, "zone_trips")
    lookup = read_table(spark, small_dir, "zones")
    assert _same_multiset(
        zones.intra_borough_trips(trips, lookup), zones.intra_borough_trips_sql(spark, trips, lookup)
    )


def test_top_pairs_are_the_largest_name_pairs(spark, small_dir):
    trips = read_table(spark, small_dir, "zone_trips")
    lookup = read_table(spark, small_dir, "zones")
    every = zones.zone_name_pair_counts(trips, lookup)
    first = every.orderBy(F.col("TotalTrips").desc(), "PickupZone", "DropoffZone").limit(20)
    assert [tuple(r) for r in first.collect()] == [tuple(r) for r in zones.top_zone_pairs(trips, lookup).collect()]


def test_night_months_sum_to_night_totals(spark, small_dir):
    trips = read_table(spark, small_dir, "zone_trips")
    by_month = calendar.night_trips_per_vendor_by_month(trips).groupBy("VendorID").agg(
        F.sum("NightTrips").cast("bigint").alias("NightTrips")
    )
    assert _same_multiset(by_month, calendar.night_trips_per_vendor(trips))


def test_pair_counts_sum_to_rows_and_shares_sum_to_one(spark, small_dir):
    trips = read_table(spark, small_dir, "zone_trips")
    assert zones.zone_pair_counts(trips).agg(F.sum("trips")).first()[0] == trips.count()
    shares = calendar.vendor_share_by_month(trips).groupBy("pickup_month").agg(F.sum("share").alias("s"))
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in shares.collect())


def test_dedupe_is_idempotent_and_counts_distinct_rows(spark, small_dir):
    trips = read_table(spark, small_dir, "zone_trips")
    once = quality.dedupe_zone_trips(trips)
    assert once.count() == trips.distinct().count()
    assert _same_multiset(quality.dedupe_zone_trips(once), once)
    summary = quality.duplicate_trip_summary(trips).first()
    assert summary["distinct_rows"] == once.count()
    assert summary["total_rows"] - summary["distinct_rows"] == summary["surplus_copies"]


def test_valid_and_quarantined_trips_partition_the_input(spark, small_dir):
    trips = read_table(spark, small_dir, "zone_trips")
    classified = quality.classify_zone_trips(trips, read_table(spark, small_dir, "zones"))
    valid = classified.where(F.size("reasons") == 0).select(*ZONE_TRIP_COLUMNS)
    invalid = classified.where(F.size("reasons") > 0).select(*ZONE_TRIP_COLUMNS)
    assert _same_multiset(valid.unionByName(invalid), trips.select(*ZONE_TRIP_COLUMNS))


def test_text_key_lookup_equals_integer_lookup_except_the_bad_id(spark, small_dir):
    trips = read_table(spark, small_dir, "zone_trips")
    lookup = read_table(spark, small_dir, "zones")
    text_ids = (
        F.when(F.col("LocationID") == 7, F.lit("07"))
        .when(F.col("LocationID") == 8, F.lit(" 8"))
        .when(F.col("LocationID") == 265, F.lit("n/a"))
        .otherwise(F.col("LocationID").cast("string"))
    )
    by_text = zones.trips_with_pickup_zone_text_key(trips, lookup.withColumn("LocationID", text_ids))
    by_int = zones.trips_with_pickup_zone(trips, lookup).where(F.col("PULocationID") != 265)
    assert _same_multiset(by_text, by_int)


def test_approx_distinct_pairs_within_five_percent(spark, small_dir):
    trips = read_table(spark, small_dir, "zone_trips")
    got = {r["pickup_month"]: r for r in zones.approx_distinct_zone_pairs(trips).collect()}
    exact = (
        trips.where(F.year("tpep_pickup_datetime") == 2024)
        .groupBy(F.month("tpep_pickup_datetime").alias("m"))
        .agg(F.count_distinct("PULocationID", "DOLocationID").alias("pairs"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    assert sorted(got) == sorted(r["m"] for r in exact)
    for r in exact:
        assert got[r["m"]]["trips"] == r["n"]
        assert abs(got[r["m"]]["pairs"] - r["pairs"]) <= 0.05 * r["pairs"]


def test_approx_fare_quantiles_are_real_fares_within_rank_error(spark, small_dir):
    trips = read_table(spark, small_dir, "zone_trips")
    lookup = read_table(spark, small_dir, "zones")
    approx = zones.approx_fare_quantiles_by_borough(trips, lookup).collect()
    fares = zones.lookup_join(trips.select("PULocationID", "fare_amount"), lookup, "PULocationID",
                              "LocationID", {"Borough": "Borough"})
    by_borough = {}
    for r in fares.collect():
        by_borough.setdefault(r["Borough"], []).append(r["fare_amount"])
    for row in approx:
        values = np.sort(np.array(by_borough[row["Borough"]]))
        n = len(values)
        assert row["trips"] == n
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p99", 0.99)):
            v = row[name]
            assert v in values
            lo, hi = np.searchsorted(values, v, "left"), np.searchsorted(values, v, "right")
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_heavy_pairs_meet_the_thresholds(spark, small_dir):
    trips = read_table(spark, small_dir, "zone_trips")
    n = trips.count()
    exact = {(r[0], r[1]): r[2] for r in zones.zone_pair_counts(trips).collect()}
    got = {(r[0], r[1]): r[2] for r in zones.approx_heavy_zone_pairs(trips).collect()}
    for pair, count in exact.items():
        if count >= 0.002 * n:
            assert pair in got
        if count < 0.0015 * n:
            assert pair not in got
    for pair, estimate in got.items():
        assert abs(estimate - exact[pair]) <= 0.0002 * n


def test_pagerank_matches_an_exact_solve(spark, small_dir):
    trips = read_table(spark, small_dir, "zone_trips")
    lookup = read_table(spark, small_dir, "zones")
    ranks = {r[0]: r[1] for r in models.zone_flow_pagerank(trips, lookup).collect()}
    ids = sorted(r[0] for r in lookup.select("LocationID").collect())
    index = {v: i for i, v in enumerate(ids)}
    n, d = len(ids), 0.85
    w = np.zeros((n, n))
    for r in trips.groupBy("PULocationID", "DOLocationID").count().collect():
        if r[0] in index and r[1] in index:
            w[index[r[0]], index[r[1]]] += r[2]
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for a in range(n):
        m[:, a] = w[a] / out[a] if out[a] > 0 else 1.0 / n
    exact = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    assert abs(sum(ranks.values()) - 1.0) < 1e-9
    for v, i in index.items():
        assert abs(ranks[v] - exact[i]) <= 1e-6 * exact[i]


def test_hotspot_clusters_cover_every_real_pickup(spark, small_dir):
    geo = read_table(spark, small_dir, "geo_trips")
    clusters = models.pickup_hotspot_clusters(geo).collect()
    assert len(clusters) == 40
    real = geo.where(on_earth(F.col("pickup_latitude"), F.col("pickup_longitude"))).count()
    assert sum(r["trips"] for r in clusters) == real


def test_models_beat_the_mean_baseline(spark, small_dir):
    trips = read_table(spark, small_dir, "zone_trips")
    lookup = read_table(spark, small_dir, "zones")
    tip = models.tip_amount_model(trips, lookup, max_iter=20).scores.first()
    assert tip["train_rows"] > 0 and tip["test_rows"] > 0
    assert tip["rmse"] <= 0.9 * tip["baseline_rmse"]
    duration = models.trip_duration_model(trips, lookup, max_iter=20).scores.first()
    assert duration["rmse"] <= 0.85 * duration["baseline_rmse"]


def test_demand_forecast_covers_every_december_hour(spark, small_dir):
    trips = read_table(spark, small_dir, "zone_trips")
    lookup = read_table(spark, small_dir, "zones")
    forecast = models.hourly_demand_forecast(trips, lookup)
    boroughs = forecast.select("Borough").distinct().count()
    assert forecast.count() == boroughs * 31 * 24
    assert forecast.where(F.col("forecast_trips").isNull() | (F.col("forecast_trips") < 0)).count() == 0


def test_demand_forecast_beats_a_flat_forecast_on_december(spark):
    data_dir = scale_dir("sf0.1")
    forecast = models.hourly_demand_forecast(read_table(spark, data_dir, "zone_trips"), read_table(spark, data_dir, "zones"))
    flat = forecast.groupBy(F.col("Borough").alias("__b")).agg(F.avg("actual_trips").alias("flat"))
    scored = forecast.join(flat, F.col("Borough").eqNullSafe(F.col("__b")))
    errors = scored.agg(
        F.avg(F.abs(F.col("forecast_trips") - F.col("actual_trips"))).alias("model"),
        F.avg(F.abs(F.col("flat") - F.col("actual_trips"))).alias("flat"),
    ).first()
    assert errors["model"] < errors["flat"]


def test_saved_model_scores_new_trips(spark, small_dir, tmp_path_factory):
    trips = read_table(spark, small_dir, "zone_trips")
    lookup = read_table(spark, small_dir, "zones")
    fitted = models.trip_duration_model(trips, lookup, max_iter=5)
    path = str(tmp_path_factory.mktemp("model") / "duration")
    fitted.model.write().overwrite().save(path)
    scored = models.score_trips(path, trips.limit(50), lookup, "duration_min")
    assert scored.where(F.col("prediction").isNull()).count() == 0
    assert scored.count() > 0


def test_hotspot_points_sit_in_their_nearest_cluster(spark, small_dir):
    geo = read_table(spark, small_dir, "geo_trips")
    clusters = models.pickup_hotspot_clusters(geo).collect()
    centres = np.array([[r["center_latitude"], r["center_longitude"]] for r in clusters])
    sizes = {i: r["trips"] for i, r in enumerate(clusters)}
    points = np.array(
        geo.where(on_earth(F.col("pickup_latitude"), F.col("pickup_longitude")))
        .select("pickup_latitude", "pickup_longitude")
        .collect()
    )
    # A degree of longitude is shorter than one of latitude.
    scale = np.array([1.0, np.cos(np.radians(points[:, 0].mean()))])
    nearest = np.argmin((((points[:, None, :] - centres[None, :, :]) * scale) ** 2).sum(axis=2), axis=1)
    counts = np.bincount(nearest, minlength=len(centres))
    moved = sum(abs(int(counts[i]) - sizes[i]) for i in sizes) / 2
    assert moved <= 0.01 * len(points)
