"""Refunds, waiting taxis, stored daily totals and predictions over made-up trips."""

from __future__ import annotations

import random
from collections import Counter, deque
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from taxilens.jobs import batch, outputs
from taxilens.plans import waiting
from taxilens.plans.fleet import peak_trips_under_way_by_date
from taxilens.plans.quality import dedupe_zone_trips
from taxilens.plans.refunds import match_refunds, refund_report
from taxilens.schemas import ZONE_TRIP_COLUMNS, ZONE_TRIP_TYPES
from taxilens.sources.tables import read_table

SCHEMA = ", ".join(f"{c} {t}" for c, t in ZONE_TRIP_TYPES.items())
NOON = datetime(2024, 3, 10, 12)


def trip(**fields):
    made_up = {
        "VendorID": 1, "tpep_pickup_datetime": NOON, "tpep_dropoff_datetime": NOON + timedelta(minutes=9),
        "trip_distance": 2.0, "PULocationID": 5, "DOLocationID": 6, "total_amount": 10.0,
    }
    return tuple((made_up | fields).get(c) for c in ZONE_TRIP_COLUMNS)


def test_each_refund_cancels_one_trip(spark):
    rows = [trip(total_amount=t) for t in (10.0, 10.0, 10.0, -10.0, -10.0, -7.5, 0.0, None)]
    rows += [trip(VendorID=None, total_amount=t) for t in (4.1, -4.1, -4.1)]
    rows += [trip(tpep_dropoff_datetime=None, total_amount=t) for t in (3.0, -3.0)] + [trip(DOLocationID=9, total_amount=-10.0)]
    matched = match_refunds(spark.createDataFrame(rows, SCHEMA)).cache()
    found = Counter((r["VendorID"], r["total_amount"], r["outcome"]) for r in matched.collect())
    assert found == {
        (1, 10.0, "cancelled"): 2, (1, 10.0, "standing"): 1, (1, -10.0, "cancelled"): 2, (1, -10.0, "open_refund"): 1,
        (1, -7.5, "open_refund"): 1, (1, 0.0, "standing"): 1, (1, None, "standing"): 1, (None, 4.1, "cancelled"): 1,
        (None, -4.1, "cancelled"): 1, (None, -4.1, "open_refund"): 1, (1, 3.0, "cancelled"): 1, (1, -3.0, "cancelled"): 1,
    }
    report = {r["VendorID"]: tuple(r)[2:] for r in refund_report(matched).collect()}
    assert report == {1: (4, 5, 3, -17.5), None: (1, 2, 1, -4.1)}


def test_of_equal_charges_the_first_by_hash_is_cancelled(spark):
    rows = [trip(passenger_count=n, trip_distance=d) for n, d in ((1, 0.0), (2, -0.0), (3, 0.0), (3, 0.0), (None, 0.0))]
    rows += [trip(passenger_count=n, trip_distance=0.0, total_amount=-10.0) for n in (1, None)]
    trips = spark.createDataFrame(rows, SCHEMA)
    charges = trips.where("total_amount > 0").orderBy(F.xxhash64(*trips.columns)).limit(2)
    cancelled = match_refunds(trips).where("outcome = 'cancelled' and total_amount > 0").drop("outcome")
    assert Counter(map(tuple, cancelled.collect())) == Counter(map(tuple, charges.collect()))


def test_repeated_trips_with_nulls_and_odd_numbers_count_once(spark):
    odd = [{}, {"VendorID": None}, {"trip_distance": float("nan")}, {"tip_amount": None, "passenger_count": 1}, {"tip_amount": 1.0}]
    rows = [trip(**fields) for fields in odd] * 2 + [trip(trip_distance=0.0), trip(trip_distance=-0.0)]
    found = dedupe_zone_trips(spark.createDataFrame(rows, SCHEMA))
    assert found.columns == list(ZONE_TRIP_COLUMNS)
    assert found.count() == len(odd) + 1


def test_peaks_at_midnight_at_handovers_and_around_new_year(spark):
    spans = [
        ("2023-12-31 23:50:00", "2024-01-01 00:10:00"), ("2023-12-31 23:55:00", "2024-01-01 00:00:00"),
        ("2024-03-01 10:00:00", "2024-03-01 10:10:00"), ("2024-03-01 10:10:00", "2024-03-01 10:20:00"),
        ("2024-03-01 10:10:00", "2024-03-01 10:20:00"), ("2024-03-02 08:00:00", "2024-03-02 08:00:00"),
        ("2024-03-03 09:00:00", "2024-03-04 09:00:00"), ("2024-03-05 09:00:00", "2024-03-06 09:00:01"),
        ("2024-12-31 23:59:59", "2025-01-01 00:30:00"), ("2025-01-01 00:00:00", "2025-01-01 00:30:00"), ("2024-03-07 09:00:00", None),
    ]
    time = lambda text: text and datetime.fromisoformat(text)
    trips = spark.createDataFrame([trip(tpep_pickup_datetime=time(a), tpep_dropoff_datetime=time(b)) for a, b in spans], SCHEMA)
    found = peak_trips_under_way_by_date(trips).collect()
    assert len(found) == 366 and all(r["peak_time"].date() == r["trip_date"] for r in found)
    assert {str(r["peak_time"]) for r in found if r["peak_trips"]} == {
        "2024-01-01 00:00:00", "2024-03-01 10:00:00", "2024-03-03 09:00:00", "2024-03-04 00:00:00", "2024-12-31 23:59:59",
    }
    assert {r["peak_trips"] for r in found} == {0, 1}


def queue(trips, patience):
    """Serve the pickups of every zone one after the other."""
    events = sorted([(t[3], t[1], 0) for t in trips] + [(t[2], t[0], 1) for t in trips])
    there, found = {}, {}
    for zone, time, pickup in events:
        counts, taxis = found.setdefault(zone, [0, 0, 0, 0]), there.setdefault(zone, deque())
        while taxis and taxis[0] + patience < time:
            taxis.popleft()
        if not pickup:
            taxis.append(time)
            counts[0] += 1
        elif taxis:
            counts[1] += 1
            counts[3] += time - taxis.popleft()
        else:
            counts[2] += 1
    return found


@pytest.mark.parametrize("seed", range(3))
def test_waiting_taxis_equal_a_queue_served_trip_by_trip(spark, monkeypatch, seed):
    # Short blocks, so that taxis often wait from one into the next.
    monkeypatch.setattr(waiting, "BLOCK", 300)
    rng, start = random.Random(seed), datetime(2024, 1, 1)
    trips = set()
    while len(trips) < 1500:
        begin = rng.randrange(9000)
        trips.add((begin, begin + rng.randrange(1, 400), rng.choice((1, 1, 1, 2, 3)), rng.choice((1, 1, 2, 3))))
    time = lambda s: start + timedelta(seconds=s)
    rows = [trip(tpep_pickup_datetime=time(a), tpep_dropoff_datetime=time(b), PULocationID=p, DOLocationID=d) for a, b, p, d in trips]
    ignored = [rows[0], trip(tpep_dropoff_datetime=NOON), trip(tpep_dropoff_datetime=NOON + timedelta(hours=25))]
    zones = spark.createDataFrame([(i, "Zone") for i in range(1, 5)], "LocationID long, Zone string")
    found = waiting.taxi_waiting_time_by_zone(spark.createDataFrame(rows + ignored, SCHEMA), zones, patience=200).collect()
    expected = queue(trips, 200) | {4: [0, 0, 0, 0]}
    assert {r["LocationID"]: [r["arrivals"], r["hired"], r["unserved_pickups"]] for r in found} == {z: c[:3] for z, c in expected.items()}
    for r in found:
        arrived, hired, _, waited = expected[r["LocationID"]]
        assert r["left_empty"] == arrived - hired
        assert r["avg_wait_min"] == (pytest.approx(waited / hired / 60) if hired else None)


def test_a_delivery_counts_once_however_often_it_is_loaded(spark, tmp_path):
    path = str(tmp_path / "totals")
    first, second = (spark.createDataFrame(rows, SCHEMA) for rows in ([trip(), trip()], [trip(total_amount=-0.1), trip(PULocationID=7)]))
    outputs.store_daily_totals(first, path, "first")
    for _ in range(2):
        outputs.store_daily_totals(second, path, "second")
    found = {tuple(r) for r in outputs.stored_daily_totals(spark, path).collect()}
    assert found == {(NOON.date(), 5, 3, 19.9), (NOON.date(), 7, 1, 10.0)}


def test_unusual_days_of_an_empty_year(spark, small_dir):
    trips = read_table(spark, small_dir, "zone_trips").where("false")
    assert batch.calendar.unusual_days_by_borough(trips, read_table(spark, small_dir, "zones")).count() == 0
