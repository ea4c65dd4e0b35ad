"""Arrival delays forecast at take-off from what is known by then."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.columns import blank_as_zero, strict_number
from quarry.session import ensure_checkpoint_dir

NUMBERS = ("left_late", "airborne_late", "taxi_minutes")
CODES = ("flown_by", "flown_from", "flown_to", "hour", "weekday")

# An airport's or carrier's own delay counts in full once it has many more flights than this.
PRIOR_FLIGHTS = 50


def minutes_of_day(hhmm: str) -> Column:
    """Minutes since midnight of a time such as 0935, NULL for a blank."""
    t = strict_number(F.nullif(F.col(hhmm), F.lit("")), "int", hhmm)
    return F.floor(t / 100) * 60 + t % 100


def _minutes_after(time: str, scheduled: str) -> Column:
    """Minutes from one time of day to another, between half a day early and half a day late."""
    late = minutes_of_day(time) - minutes_of_day(scheduled)
    return F.coalesce(F.pmod(late + 720, F.lit(1440)) - 720, F.lit(0)).cast("double")


def airborne(raw: DataFrame) -> DataFrame:
    """The flight records that took off, with ``delay`` (the arrival delay in minutes, NULL if
    blank) and the model's inputs, all known at take-off.  A blank code is NULL, like one unseen."""
    codes = (F.col("unique_carrier"), F.col("origin_airport_id"), F.col("dest_airport_id"),
             F.substring("crs_dep_time", 1, 2), F.col("day_of_week"))
    return raw.where(F.col("wheels_off") != "").select(
        "*", strict_number(F.nullif(F.col("arr_delay"), F.lit("")), "double", "arr_delay").alias("delay"),
        F.greatest(_minutes_after("dep_time", "crs_dep_time"), blank_as_zero("dep_delay_new", "double", "dep_delay_new"))
        .alias("left_late"),
        _minutes_after("wheels_off", "crs_dep_time").alias("airborne_late"),
        blank_as_zero("taxi_out", "double", "taxi_out").alias("taxi_minutes"),
        *[F.nullif(code, F.lit("")).alias(name) for name, code in zip(CODES, codes)])


def fit_delay_model(flights: DataFrame, prior_flights: float = PRIOR_FLIGHTS) -> PipelineModel:
    """A linear model of ``delay`` on flights from :func:`airborne`; those without a delay are
    left out.

    Carriers, airports, hours and weekdays each add their own minutes, shrunk towards none
    where flights are few.  A code that the model never saw adds nothing."""
    ensure_checkpoint_dir(flights.sparkSession)
    known = flights.where(F.col("delay").isNotNull()).select("delay", *NUMBERS, *CODES).checkpoint()
    n = known.count()
    if not n:
        raise ValueError("no earlier flight has an arrival delay to learn from")
    slots, flags = [f"{c}_slot" for c in CODES], [f"{c}_flags" for c in CODES]
    return Pipeline(stages=[
        StringIndexer(inputCols=[*CODES], outputCols=slots, handleInvalid="keep"),
        OneHotEncoder(inputCols=slots, outputCols=flags, dropLast=False),
        VectorAssembler(inputCols=[*NUMBERS, *flags], outputCol="features"),
        LinearRegression(labelCol="delay", predictionCol="predicted", regParam=prior_flights / n, standardization=False),
    ]).fit(known)


def forecast_delays(model: PipelineModel, flights: DataFrame) -> DataFrame:
    """``flights`` from :func:`airborne` with ``predicted``, the expected arrival delay in minutes."""
    return model.transform(flights).select(*flights.columns, "predicted")
