"""Flights: code lookups, per-carrier ordering and delay aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.constants import AIRPORT_TABLE, CARRIER_TABLE, CITY_TABLE

# Code tables larger than this many rows are joined with a shuffle instead of broadcast.
BROADCAST_LOOKUP_ROWS = 1_000_000

# Row order after the key: payload columns ascending as text.
PAYLOAD = ("fl_date", "origin_airport_id", "origin_city_id", "dest_city_id")


def checked_lookups(lookups: DataFrame) -> DataFrame:
    """The code tables, after checking that no ``(table_name, code)`` occurs twice.

    A duplicate would multiply flights in the joins, so it fails the job here.  Runs
    one small aggregation over the code tables.
    """
    dup = lookups.groupBy("table_name", "code").count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"code table holds ({dup[0]['table_name']}, {dup[0]['code']}) more than once")
    return lookups


def _maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_LOOKUP_ROWS) -> DataFrame:
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def _names(lookups: DataFrame, table: str, alias: str) -> DataFrame:
    return lookups.where(F.col("table_name") == table).select(
        F.col("code").alias(f"_{alias}_code"), F.col("description").alias(alias))


def with_names(flights: DataFrame, lookups: DataFrame, roles: dict[str, tuple[str, Column]]) -> DataFrame:
    """Left-join one name column per role: ``roles[name] = (table_name, code column)``.

    The code tables are broadcast when they are small enough (checked by counting),
    otherwise joined with a shuffle.
    """
    lk = _maybe_broadcast(checked_lookups(lookups))
    out = flights
    for alias, (table, code) in roles.items():
        out = out.withColumn(f"_{alias}_key", code)
        names = _names(lk, table, alias)
        out = out.join(names, out[f"_{alias}_key"] == names[f"_{alias}_code"], "left").drop(
            f"_{alias}_key", f"_{alias}_code")
    return out


def flight_roles() -> dict[str, tuple[str, Column]]:
    """The five looked-up codes of a parsed flight."""
    return {
        "airline": (CARRIER_TABLE, F.col("carrier")),
        "origin_airport": (AIRPORT_TABLE, F.col("origin_airport_id")),
        "origin_city": (CITY_TABLE, F.col("origin_city_id")),
        "dest_airport": (AIRPORT_TABLE, F.col("dest_airport_id").cast("string")),
        "dest_city": (CITY_TABLE, F.col("dest_city_id")),
    }


def flight_lookup_join(flights: DataFrame, lookups: DataFrame) -> DataFrame:
    """Replace carrier, airport and city codes with their names; a miss gives NULL."""
    named = with_names(flights, lookups, flight_roles())
    return named.select("airline", F.col("fl_date").alias("date"), "origin_airport", "origin_city",
                        "dest_airport", "dest_city", "arr_delay")


def sort_order() -> list[Column]:
    return [F.col("carrier"), F.col("dest_airport_id"), F.desc("arr_delay"), *[F.col(c) for c in PAYLOAD]]


def secondary_sort(flights: DataFrame, partitions: int) -> DataFrame:
    """Every carrier's flights in one partition, ordered by destination, then worst delay
    first, then the payload; ``pos`` is the 1-based place within the carrier.

    One hash exchange on the carrier and one sort within partitions; the row number
    reuses both, so no further shuffle or sort is planned.
    """
    if partitions < 1:
        raise ValueError("partitions must be at least 1")
    ordered = flights.repartition(partitions, "carrier").sortWithinPartitions(*sort_order())
    w = Window.partitionBy("carrier").orderBy(*sort_order()[1:])
    return ordered.withColumn("pos", F.row_number().over(w).cast("long"))


def worst_delays(flights: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` worst delays per (carrier, destination); repeats fill separate places.

    The row-number limit runs inside each task before the shuffle, so a hot destination
    sends at most ``k`` rows per task.
    """
    w = Window.partitionBy("carrier", "dest_airport_id").orderBy(
        F.desc("arr_delay"), *[F.col(c) for c in PAYLOAD])
    return (flights.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("carrier", "dest_airport_id", F.col("rank").cast("int"), "arr_delay", "fl_date",
                    "origin_airport_id"))


def code_uses(flights: DataFrame) -> DataFrame:
    """``(table_name, code)`` for each code a flight uses, once per flight and code."""
    roles = flight_roles()
    pairs = F.array_distinct(F.array(*[
        F.struct(F.lit(t).alias("table_name"), c.alias("code")) for t, c in roles.values()]))
    return flights.select(F.explode(pairs).alias("u")).select("u.table_name", "u.code")


def flight_code_misses(flights: DataFrame, lookups: DataFrame) -> DataFrame:
    """Codes flights use that the code tables lack, with the number of flights using each.

    Uses are counted first (map-side combined), so only distinct codes meet the tables.
    """
    counts = code_uses(flights).groupBy("table_name", "code").agg(F.count(F.lit(1)).alias("flights"))
    lk = _maybe_broadcast(checked_lookups(lookups).select("table_name", "code"))
    return counts.join(lk, ["table_name", "code"], "left_anti")
