"""The flight network: how important each airport is to the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir

# Share of an airport's importance that its flights pass on; the rest goes to all airports alike.
FOLLOWED = 0.85


def flown_flights(raw: DataFrame) -> DataFrame:
    """``(origin, dest)`` of every flight record with an arrival delay and both airports."""
    filled = [F.col(c) != "" for c in ("arr_delay", "origin_airport_id", "dest_airport_id")]
    return raw.where(filled[0] & filled[1] & filled[2]).select(
        F.col("origin_airport_id").alias("origin"), F.col("dest_airport_id").alias("dest"))


def airport_importance(flights: DataFrame, tolerance: float = 5e-4, max_rounds: int = 500) -> DataFrame:
    """``(airport_id, departures, arrivals, importance)`` for each airport in ``flights
    (origin, dest)``.

    An airport passes ``FOLLOWED`` of its importance on along its departures, in proportion to
    the flights.  What is left, and all that an airport without departures has, is spread
    over all airports alike.  Importances sum to 1, each within a share of ``tolerance``
    of the exact solution.

    The flights shrink to one row per route first, so a round's cost depends on the size
    of the network, not on the number of flights.  A round is one join and one sum over the
    routes; it passes two sums to the driver.
    """
    ensure_checkpoint_dir(flights.sparkSession)
    routes = flights.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("flights")).checkpoint()
    ends = routes.select(F.col("origin").alias("airport_id"), F.col("flights").alias("out"), F.lit(0).alias("in")).unionByName(
        routes.select(F.col("dest").alias("airport_id"), F.lit(0).alias("out"), F.col("flights").alias("in")))
    airports = ends.groupBy("airport_id").agg(
        F.sum("out").cast("long").alias("departures"), F.sum("in").cast("long").alias("arrivals")).checkpoint()
    n = airports.count()
    leaving = airports.select(F.col("airport_id").alias("origin"), "departures")
    shares = routes.join(leaving, "origin").select("origin", "dest", (F.col("flights") / F.col("departures")).alias("share")).checkpoint()

    # Everyone's importance is even * 1 + FOLLOWED * inflow; 'even' follows from the sum being 1.
    state = airports.select("airport_id", F.lit(0.0).alias("inflow"))
    even = 1.0 / max(n, 1)
    # The distance to the solution is at most this many times the last change of the inflows.
    reach = 2 * FOLLOWED * FOLLOWED / (1 - FOLLOWED)
    for _ in range(max_rounds if n else 0):
        importance = state.select(F.col("airport_id").alias("origin"), (even + FOLLOWED * F.col("inflow")).alias("importance"))
        passed = shares.join(importance, "origin").select(
            F.col("dest").alias("airport_id"), (F.col("importance") * F.col("share")).alias("new"), F.lit(0.0).alias("old"))
        known = state.select("airport_id", F.lit(0.0).alias("new"), F.col("inflow").alias("old"))
        flow = passed.unionByName(known).groupBy("airport_id").agg(F.sum("new").alias("inflow"), F.sum("old").alias("old")).checkpoint()
        total, change = flow.agg(F.sum("inflow"), F.sum(F.abs(F.col("inflow") - F.col("old")))).first()
        state, even = flow.select("airport_id", "inflow"), (1 - FOLLOWED * total) / n
        if reach * change <= tolerance * (1 - FOLLOWED) / n:
            break
    else:
        if n:
            raise RuntimeError(f"importances did not settle in {max_rounds} rounds")
    return airports.join(state, "airport_id").select(
        "airport_id", "departures", "arrivals", (even + FOLLOWED * F.col("inflow")).alias("importance"))
