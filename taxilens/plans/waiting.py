"""How long taxis wait for their next passenger.

Every drop-off leaves a taxi waiting in its zone; every pickup takes the one
that has waited longest; after an hour a taxi leaves.  Taxis therefore leave a
zone in the order of their arrival, and the state of a zone is one number: how
many have left.  Trips are first counted by second, and each zone's time is cut
into blocks that run in parallel, so a busy zone is spread over many tasks and
no task holds more than the seconds of a block.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.operators.columns import project_columns
from taxilens.plans.quality import dedupe_zone_trips

# Ship the functions below with each task, so that executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PU, DO, ZONE_ID = "PULocationID", "DOLocationID", "LocationID"
PICKUP, DROPOFF = "tpep_pickup_datetime", "tpep_dropoff_datetime"
DAY = 86_400
#: Seconds of a block of a zone's time.
BLOCK = 30 * DAY
#: Stands for "whatever number has left" in a block without pickups.
ANY = 1 << 60


def _steps(block: int, second: np.ndarray, arrivals: np.ndarray, pickups: np.ndarray, patience: int) -> tuple:
    """For each second with pickups: taxis arrived by then, taxis whose patience has ended, and pickups.

    Taxis are numbered by arrival; the first of the block has number 1, so
    those still there from the block before have numbers up to 0.  Before
    these arrays come how many those are, and the seconds.
    """
    own = second >= block * BLOCK
    earlier = int(arrivals[~own].sum())
    arrived = np.concatenate([[0], np.cumsum(arrivals)]) - earlier
    gone = arrived[np.searchsorted(second, second - patience, "left")]
    busy = own & (pickups > 0)
    return earlier, second[busy], arrived[1:][busy], gone[busy], pickups[busy]


def _left(left: int, arrived: np.ndarray, gone: np.ndarray, pickups: np.ndarray) -> Iterator[tuple[int, int]]:
    """Taxis that have left before and after the pickups of each second."""
    for most, least, wanted in zip(arrived.tolist(), gone.tolist(), pickups.tolist()):
        before = max(left, least)
        left = min(most, before + wanted)
        yield before, left


def taxi_waiting_time_by_zone(trips: DataFrame, zones: DataFrame, patience: int = 3600) -> DataFrame:
    """Per zone of the lookup: taxis that arrived, were hired and left empty, pickups without a taxi, and the mean wait.

    A taxi can be hired from the second it arrives until ``patience`` seconds
    later.  Trips last more than 0 and at most 24 hours; exact repeats count once.
    """
    length = F.unix_timestamp(DROPOFF) - F.unix_timestamp(PICKUP)
    kept = dedupe_zone_trips(trips).where((length > 0) & (length <= DAY))

    def event(zone: str, time: str, arrivals: int) -> Column:
        return F.struct(
            F.col(zone).alias("zone"),
            F.unix_timestamp(time).alias("second"),
            F.lit(arrivals).alias("arrivals"),
            F.lit(1 - arrivals).alias("pickups"),
        )

    by_second = (
        kept.select(F.inline(F.array(event(DO, DROPOFF, 1), event(PU, PICKUP, 0))))
        .where("zone is not null")
        .groupBy("zone", "second")
        .agg(F.sum("arrivals").alias("arrivals"), F.sum("pickups").alias("pickups"))
    )
    # Taxis that arrive just before the end of a block can be hired in the next one.
    block = F.floor(F.col("second") / BLOCK)
    late = (F.col("arrivals") > 0) & (F.col("second") >= (block + 1) * BLOCK - patience)
    blocks = F.when(late, F.array(block, block + 1)).otherwise(F.array(block))
    # The join below drops null blocks; said here, both uses of the packed seconds share one plan and one shuffle.
    seconds = by_second.withColumn("block", F.explode(blocks)).where("block is not null")

    in_order = lambda *columns: F.array_sort(F.collect_list(F.struct(*columns)))
    packed = (
        seconds.groupBy("zone", "block")
        .agg(in_order("second", "arrivals", "pickups").alias("s"))
        .select("zone", "block", *(F.col(f"s.{c}").alias(c) for c in ("second", "arrivals", "pickups")))
    )

    @F.pandas_udf("least long, most long, pickups long, arrivals long")
    def summary(block: pd.Series, second: pd.Series, arrivals: pd.Series, pickups: pd.Series) -> pd.DataFrame:
        """How the number of taxis gone at a block's end follows from that at its start."""
        found = []
        for row in zip(block, second, arrivals, pickups):
            earlier, busy, *steps = _steps(*row, patience)
            bounds = [list(_left(start, *steps))[-1][1] for start in (-earlier, ANY)] if len(busy) else [-ANY, ANY]
            found.append((*bounds, int(steps[2].sum()), int(row[2].sum()) - earlier))
        return pd.DataFrame(found, columns=["least", "most", "pickups", "arrivals"])

    summaries = packed.select("zone", "block", summary("block", "second", "arrivals", "pickups").alias("s")).select(
        "zone", "block", "s.*"
    )

    def follow(state: Column, b: Column) -> Column:
        left = F.least(b["most"], F.greatest(b["least"], b["pickups"] - state["waiting"]))
        start = F.struct(b["block"].alias("block"), state["waiting"].alias("waiting"))
        return F.struct((b["arrivals"] - left).alias("waiting"), F.concat(state["starts"], F.array(start)).alias("starts"))

    nothing = F.struct(
        F.lit(0).cast("long").alias("waiting"), F.array().cast("array<struct<block:bigint,waiting:bigint>>").alias("starts")
    )
    starts = (
        summaries.groupBy("zone")
        .agg(in_order("block", "least", "most", "pickups", "arrivals").alias("blocks"))
        .select("zone", F.inline(F.aggregate("blocks", nothing, follow, lambda s: s["starts"])))
    )

    @F.pandas_udf("arrivals long, hired long, pickups long, waited long")
    def service(
        block: pd.Series, second: pd.Series, arrivals: pd.Series, pickups: pd.Series, waiting: pd.Series
    ) -> pd.DataFrame:
        """Taxis that arrived and were hired in a block, its pickups, and the seconds that hired taxis had waited."""
        found = []
        for *row, start in zip(block, second, arrivals, pickups, waiting):
            earlier, busy, *steps = _steps(*row, patience)
            before, after = np.array(list(_left(-start, *steps)), np.int64).reshape(-1, 2).T
            # Arrival times summed over the first so many taxis; whole numbers, so the sums are exact.
            came, origin = row[2] > 0, row[0] * BLOCK
            count = np.concatenate([[0], np.cumsum(row[2][came])]) - earlier
            time = np.concatenate([[0], np.cumsum(row[2][came] * (row[1][came] - origin))])
            arrival_times = np.interp(after, count, time) - np.interp(before, count, time)
            waited = ((after - before) * (busy - origin)).sum() - arrival_times.sum()
            found.append((int(row[2].sum()) - earlier, int((after - before).sum()), int(steps[2].sum()), int(waited)))
        return pd.DataFrame(found, columns=["arrivals", "hired", "pickups", "waited"])

    served = (
        packed.join(starts, ["zone", "block"])
        .select("zone", service("block", "second", "arrivals", "pickups", "waiting").alias("s"))
        .groupBy("zone")
        .agg(*(F.sum(f"s.{c}").alias(c) for c in ("arrivals", "hired", "pickups", "waited")))
    )
    number = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    hired = number(F.col("hired"))
    return project_columns(
        zones.select(ZONE_ID).join(served, F.col(ZONE_ID) == F.col("zone"), "left"),
        LocationID=ZONE_ID,
        arrivals=number(F.col("arrivals")),
        hired=hired,
        left_empty=number(F.col("arrivals") - F.col("hired")),
        unserved_pickups=number(F.col("pickups") - F.col("hired")),
        avg_wait_min=F.when(hired > 0, F.col("waited") / hired / 60.0),
    )
