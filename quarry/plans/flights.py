"""Flight jobs: parsing, code lookups, per-carrier ordering and delay reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.constants import AIRPORT_TABLE, CARRIER_TABLE
from quarry.operators import flights as ops
from quarry.operators import forecast, network
from quarry.session import new_output_dir, table_path
from quarry.sources.flights import parse_flights, read_flight_records, read_lookups


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_flight_records(spark, table_path(data_dir, "flights"))


def _flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_flights(_raw(spark, data_dir))


def _lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lookups(spark, table_path(data_dir, "flight_lookups"))


FLIGHTS_SQL_PREFIX = """
WITH parsed AS (
  SELECT unique_carrier AS carrier,
         CAST(coalesce(nullif(dest_airport_id, ''), '0') AS INTEGER) AS dest_airport_id,
         CAST(coalesce(nullif(arr_delay, ''), '0') AS DOUBLE) AS arr_delay,
         fl_date, origin_airport_id, origin_city_market_id AS origin_city_id,
         dest_city_market_id AS dest_city_id, arr_delay AS arr_delay_text, cancelled
  FROM flights)
"""


def flights_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights keyed by (carrier, destination airport, arrival delay) with their payload."""
    return _flights(spark, data_dir)


FLIGHTS_LOAD_SQL = FLIGHTS_SQL_PREFIX + """
SELECT carrier, dest_airport_id, arr_delay, fl_date, origin_airport_id, origin_city_id, dest_city_id FROM parsed
"""


def flight_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights with carrier, airport and city names in place of codes."""
    return ops.flight_lookup_join(_flights(spark, data_dir), _lookups(spark, data_dir))


FLIGHT_LOOKUP_JOIN_SQL = FLIGHTS_SQL_PREFIX + """
, lk AS (SELECT * FROM flight_lookups)
SELECT c.description AS airline, p.fl_date AS date, oa.description AS origin_airport,
       oc.description AS origin_city, da.description AS dest_airport, dc.description AS dest_city,
       p.arr_delay
FROM parsed p
LEFT JOIN lk c ON c.table_name = 'L_UNIQUE_CARRIERS' AND c.code = p.carrier
LEFT JOIN lk oa ON oa.table_name = 'L_AIRPORT_ID' AND oa.code = p.origin_airport_id
LEFT JOIN lk oc ON oc.table_name = 'L_CITY_MARKET_ID' AND oc.code = p.origin_city_id
LEFT JOIN lk da ON da.table_name = 'L_AIRPORT_ID' AND da.code = CAST(p.dest_airport_id AS VARCHAR)
LEFT JOIN lk dc ON dc.table_name = 'L_CITY_MARKET_ID' AND dc.code = p.dest_city_id
"""


def flight_delay_sort(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """The whole flight job: each carrier's flights in one partition, by destination and
    worst delay first, numbered within the carrier."""
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return ops.secondary_sort(_flights(spark, data_dir), n)


FLIGHT_DELAY_SORT_SQL = FLIGHTS_SQL_PREFIX + """
SELECT carrier, dest_airport_id, arr_delay, fl_date, origin_airport_id, origin_city_id, dest_city_id,
       row_number() OVER (PARTITION BY carrier ORDER BY dest_airport_id, arr_delay DESC, fl_date,
                          origin_airport_id, origin_city_id, dest_city_id) AS pos
FROM parsed
"""


def worst_delays_per_destination(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three worst arrival delays per carrier and destination."""
    return ops.worst_delays(_flights(spark, data_dir), 3)


WORST_DELAYS_PER_DESTINATION_SQL = FLIGHTS_SQL_PREFIX + """
, r AS (SELECT *, row_number() OVER (PARTITION BY carrier, dest_airport_id
               ORDER BY arr_delay DESC, fl_date, origin_airport_id, origin_city_id, dest_city_id) AS rank
        FROM parsed)
SELECT carrier, dest_airport_id, CAST(rank AS INTEGER) AS rank, arr_delay, fl_date, origin_airport_id
FROM r WHERE rank <= 3
"""


def carrier_destination_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and destination, with names: flights flown, mean and worst delay.

    Aggregated before the lookups, so the joins see one row per group.
    """
    raw = _raw(spark, data_dir)
    flown = parse_flights(raw.where(F.col(raw.columns[20]) != ""))
    agg = flown.groupBy("carrier", "dest_airport_id").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("arr_delay").alias("mean_delay"),
        F.max("arr_delay").alias("max_delay"))
    named = ops.with_names(agg, _lookups(spark, data_dir), {
        "carrier_name": (CARRIER_TABLE, F.col("carrier")),
        "airport_name": (AIRPORT_TABLE, F.col("dest_airport_id").cast("string")),
    })
    return named.select("carrier", "dest_airport_id", "carrier_name", "airport_name", "flights",
                        "mean_delay", "max_delay")


CARRIER_DESTINATION_DELAYS_SQL = FLIGHTS_SQL_PREFIX + """
, agg AS (SELECT carrier, dest_airport_id, count(*) AS flights, avg(arr_delay) AS mean_delay,
                 max(arr_delay) AS max_delay
          FROM parsed WHERE arr_delay_text <> '' GROUP BY 1, 2)
SELECT a.carrier, a.dest_airport_id, c.description AS carrier_name, d.description AS airport_name,
       a.flights, a.mean_delay, a.max_delay
FROM agg a
LEFT JOIN flight_lookups c ON c.table_name = 'L_UNIQUE_CARRIERS' AND c.code = a.carrier
LEFT JOIN flight_lookups d ON d.table_name = 'L_AIRPORT_ID' AND d.code = CAST(a.dest_airport_id AS VARCHAR)
"""


def carrier_daily_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and date: flights, cancellations and mean delay of flown flights."""
    raw = _raw(spark, data_dir)
    carrier, date, delay, cancelled = (F.col(raw.columns[i]) for i in (3, 2, 20, 21))
    from quarry.functions.columns import strict_number
    d = strict_number(F.nullif(delay, F.lit("")), "double", "arr_delay")
    return raw.groupBy(carrier.alias("carrier"), date.alias("fl_date")).agg(
        F.count(F.lit(1)).alias("flights"), F.count_if(cancelled == "1.00").alias("cancelled"),
        F.avg(d).alias("mean_delay"))


CARRIER_DAILY_DELAYS_SQL = """
SELECT unique_carrier AS carrier, fl_date, count(*) AS flights,
       count(*) FILTER (WHERE cancelled = '1.00') AS cancelled,
       avg(CAST(nullif(arr_delay, '') AS DOUBLE)) AS mean_delay
FROM flights GROUP BY 1, 2
"""


def flight_code_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check: codes flights use that the code tables lack, with their use counts."""
    return ops.flight_code_misses(_flights(spark, data_dir), _lookups(spark, data_dir))


FLIGHT_CODE_MISSES_SQL = FLIGHTS_SQL_PREFIX + """
, uses AS (SELECT DISTINCT rid, table_name, code FROM (
    SELECT rid, 'L_UNIQUE_CARRIERS' AS table_name, carrier AS code FROM (SELECT row_number() OVER () AS rid, * FROM parsed)
    UNION ALL SELECT rid, 'L_AIRPORT_ID', origin_airport_id FROM (SELECT row_number() OVER () AS rid, * FROM parsed)
    UNION ALL SELECT rid, 'L_CITY_MARKET_ID', origin_city_id FROM (SELECT row_number() OVER () AS rid, * FROM parsed)
    UNION ALL SELECT rid, 'L_AIRPORT_ID', CAST(dest_airport_id AS VARCHAR) FROM (SELECT row_number() OVER () AS rid, * FROM parsed)
    UNION ALL SELECT rid, 'L_CITY_MARKET_ID', dest_city_id FROM (SELECT row_number() OVER () AS rid, * FROM parsed)))
SELECT table_name, code, count(*) AS flights FROM uses
WHERE NOT EXISTS (SELECT 1 FROM flight_lookups l WHERE l.table_name = uses.table_name AND l.code = uses.code)
GROUP BY 1, 2
"""


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of arrival delay per carrier (flown flights,
    rank error at most 1/10000 of the group size)."""
    raw = _raw(spark, data_dir)
    flown = parse_flights(raw.where(F.col(raw.columns[20]) != ""))
    q = flown.groupBy("carrier").agg(F.percentile_approx("arr_delay", [0.5, 0.95], 10000).alias("p"))
    return q.select("carrier", F.get("p", 0).alias("p50"), F.get("p", 1).alias("p95"))


def airport_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports with their flights and their importance in the flight network."""
    found = network.airport_importance(network.flown_flights(_raw(spark, data_dir)))
    named = ops.with_names(found, _lookups(spark, data_dir), {"name": (AIRPORT_TABLE, F.col("airport_id"))})
    return named.select("airport_id", "name", "departures", "arrivals", "importance")


def arrival_delay_forecast(spark: SparkSession, data_dir: str, cutoff: str = "2016-10-01",
                           model_dir: str | None = None) -> DataFrame:
    """The expected arrival delay, at take-off, of every flight from ``cutoff`` on.

    The model learns from the flights before that date only.  It is saved to ``model_dir`` (a
    new folder) or below the shared folder, to be loaded with ``PipelineModel.load``."""
    flights = forecast.airborne(_raw(spark, data_dir))
    model = forecast.fit_delay_model(flights.where(F.col("fl_date") < cutoff))
    model.save(model_dir or new_output_dir(spark, "delay_model"))
    return forecast.forecast_delays(model, flights.where(F.col("fl_date") >= cutoff)).select(
        F.col("unique_carrier").alias("carrier"), "fl_date", "origin_airport_id", "dest_airport_id", "crs_dep_time",
        F.col("delay").alias("arr_delay"), "predicted")
