"""PageRank over a weighted directed graph held as DataFrames.

The graph is an edge table ``(src, dst, weight)`` and a node table ``(id)``.
Each power step is a join of the rank table with the normalised edges and
an aggregate by destination, all distributed.  A dangling node spreads its
rank evenly over all nodes, which only scales the solution; so the steps leave
that rank out, and the result is divided by its total at the end.  Several
steps are chained into one Spark job and the result is cut from its lineage
by writing it as a Parquet table in the session's shared folder and reading
it back.  (A checkpoint would keep the plan's size estimate, which Catalyst
multiplies at every join, so the estimate would grow without bound from one
block to the next; a table read back carries its true size.)  A few
totals per block of steps reach the driver.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.session import work_path


def _step(ranks: DataFrame, transitions: DataFrame, n: int, damping: float) -> DataFrame:
    # The transitions hold a zero-weight edge from every node to itself, so
    # the aggregate by destination has a row for every node.
    return (
        transitions.join(ranks, transitions["src"] == ranks["id"])
        .groupBy(F.col("dst").alias("id"))
        .agg(((1.0 - damping) / n + damping * F.sum(F.col("rank") * F.col("p"))).alias("rank"))
    )


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 5e-7,
    max_steps: int = 1000,
    steps_per_job: int = 5,
) -> DataFrame:
    """Ranks ``(id, pagerank)`` summing to 1.

    Solves ``r(v) = (1 - d)/N + d (sum_a r(a) w(a, v) / W(a) + sum_dangling r(a) / N)``
    by power iteration.  The map contracts L1 distances by ``d``, so after a
    step of size ``s`` the distance to the exact solution is at most
    ``s d / (1 - d)``; iteration stops once twice that bound is below
    ``tolerance`` times the smallest rank, which bounds every rank's
    relative error by ``tolerance``.  Raises an error if ``max_steps`` are not
    enough.  Graphs with several closed groups of
    nodes keep an error component that shrinks by exactly ``d`` per step;
    when the steps show that rate, the last step is extrapolated
    geometrically, which removes that component at once.
    """
    spark = nodes.sparkSession
    run = work_path(spark, "pagerank", uuid.uuid4().hex)

    def materialise(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("id"), F.lit(0.0).alias("pagerank"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    node_ids = materialise(nodes.select("id").distinct(), "nodes")
    links = (
        edges.join(out_weight, "src")
        .where(F.col("total") > 0)
        .select("src", "dst", (F.col("weight") / F.col("total")).alias("p"))
    )
    itself = node_ids.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("p"))
    transitions = materialise(links.unionByName(itself), "transitions")
    ranks = node_ids.select("id", F.lit(1.0 / n).alias("rank"))
    done = 0
    extrapolate = True
    undo = None
    while done < max_steps:
        before_last = ranks
        for _ in range(max(steps_per_job, 2) - 2):
            before_last = _step(before_last, transitions, n, damping)
        previous = _step(before_last, transitions, n, damping)
        current = _step(previous, transitions, n, damping)
        done += max(steps_per_job, 2)
        block = materialise(
            current.join(previous.withColumnRenamed("rank", "before"), "id")
            .join(before_last.withColumnRenamed("rank", "earlier"), "id")
            .select(
                "id",
                "rank",
                (F.col("rank") - F.col("before")).alias("change"),
                (F.col("before") - F.col("earlier")).alias("last_change"),
            ),
            f"step-{done}",
        )
        stats = block.agg(
            F.sum(F.abs("change")).alias("step"),
            F.min("rank").alias("smallest"),
            F.sum("rank").alias("total"),
            F.sum(F.col("change") * F.col("last_change")).alias("along"),
            F.sum(F.col("last_change") * F.col("last_change")).alias("last_size"),
            F.sum(F.col("change") * F.col("change")).alias("size"),
        ).first()
        if undo is not None and stats["step"] >= undo[1]:
            # The extrapolation did not help: go back and stop extrapolating.
            ranks, extrapolate, undo = undo[0], False, None
            continue
        undo = None
        ranks = block.select("id", "rank")
        if 2 * stats["step"] * damping / (1.0 - damping) <= tolerance * stats["smallest"]:
            return ranks.select("id", (F.col("rank") / stats["total"]).alias("pagerank"))
        # When each step is the previous one scaled by exactly d, the
        # remaining error lies along directions the map scales by d, and
        # extrapolating the last step geometrically removes it.  The test
        # above still decides when to stop, so this only saves steps.
        if extrapolate and stats["last_size"] > 0:
            ratio = stats["along"] / stats["last_size"]
            aligned = stats["along"] ** 2 >= 0.9999 * stats["size"] * stats["last_size"]
            if aligned and abs(ratio - damping) <= 1e-3 * damping:
                ahead = damping / (1.0 - damping)
                undo = (ranks, stats["step"])
                ranks = materialise(
                    block.select("id", (F.col("rank") + ahead * F.col("change")).alias("rank")),
                    f"extrapolated-{done}",
                )
    raise RuntimeError(f"ranks did not converge within {max_steps} steps")
