"""Airport importance, delay forecasts and unlabelled matching on small inputs and held-out rows."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quarry.operators.forecast import airborne, fit_delay_model, forecast_delays
from quarry.operators.match_mixture import fit_match_mixture, predict_unlabelled
from quarry.operators.network import airport_importance, flown_flights
from quarry.plans import flights, linkage


def solved(routes):
    """Importances by solving the linear equations."""
    names = sorted({a for r in routes for a in r})
    n, at = len(names), {a: i for i, a in enumerate(names)}
    passed = np.zeros((n, n))
    for a, b in routes:
        passed[at[b], at[a]] += 1
    out = passed.sum(axis=0)
    passed[:, out == 0] = 1
    passed /= passed.sum(axis=0)
    x = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    return dict(zip(names, x))


@pytest.mark.parametrize("repeats", [1, 2])
def test_importance_solves_its_equations(spark, repeats):
    rng = np.random.default_rng(1)
    routes = [(f"a{i}", f"a{j}") for i, j in zip(rng.zipf(1.6, 300) % 25, rng.integers(0, 30, 300))]
    routes += [("loop", "loop"), ("a1", "end"), ("start", "a1")]
    got = airport_importance(spark.createDataFrame(routes * repeats, "origin string, dest string")).collect()
    expected = solved(routes)
    assert {r.airport_id: r.importance for r in got} == pytest.approx(expected, rel=1e-3)
    assert sum(r.importance for r in got) == pytest.approx(1)
    assert sum(r.departures for r in got) == sum(r.arrivals for r in got) == len(routes) * repeats


def test_importance_without_flights(spark):
    assert airport_importance(spark.createDataFrame([], "origin string, dest string")).collect() == []


def test_importance_leaves_out_unfinished_flights(spark):
    raw = spark.createDataFrame([("5.00", "1", "2"), ("", "1", "3"), ("0.00", "", "2"), ("0.00", "1", "")],
                                "arr_delay string, origin_airport_id string, dest_airport_id string")
    assert [tuple(r) for r in flown_flights(raw).collect()] == [("1", "2")]


@pytest.fixture(scope="module")
def forecast(spark, sf001, tmp_path_factory):
    folder = f"{tmp_path_factory.mktemp('model')}/delay"
    return flights.arrival_delay_forecast(spark, sf001, model_dir=folder).cache(), folder


def test_forecast_beats_the_median(spark, sf001, forecast):
    rows, _ = forecast
    raw = spark.read.parquet(f"{sf001}/flights.parquet")
    earlier = raw.where("fl_date < '2016-10-01' AND arr_delay <> ''")
    median = earlier.agg(F.expr("median(double(arr_delay))")).first()[0]
    model, plain = rows.where("arr_delay IS NOT NULL").agg(
        F.avg(F.abs(F.col("arr_delay") - F.col("predicted"))), F.avg(F.abs(F.col("arr_delay") - median))).first()
    assert model <= 0.7 * plain
    assert rows.count() == raw.where("fl_date >= '2016-10-01' AND wheels_off <> ''").count()
    assert rows.where("predicted IS NULL OR isnan(predicted)").count() == 0


def test_forecast_model_reloads_and_takes_unseen_codes(spark, sf001, forecast):
    model = PipelineModel.load(forecast[1])
    raw = spark.read.parquet(f"{sf001}/flights.parquet").where("fl_date >= '2016-10-01' AND arr_delay <> ''").limit(20)
    known = forecast_delays(model, airborne(raw)).select("predicted").collect()
    # What happens after take-off changes nothing.
    later = {c: F.lit("") for c in ("wheels_on", "taxi_in", "arr_time", "arr_delay")} | {"diverted": F.lit("1.00")}
    assert forecast_delays(model, airborne(raw.withColumns(later))).select("predicted").collect() == known
    odd = raw.withColumns({"unique_carrier": F.lit("??"), "origin_airport_id": F.lit(""), "dest_airport_id": F.lit("new"),
                           "crs_dep_time": F.lit(""), "taxi_out": F.lit("")})
    assert all(np.isfinite(r.predicted) for r in forecast_delays(model, airborne(odd)).collect())


def test_forecast_needs_earlier_flights(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/flights.parquet")
    with pytest.raises(ValueError, match="no earlier flight"):
        fit_delay_model(airborne(raw.where("false")))


def test_unlabelled_matches_meet_the_labels(spark, sf001):
    found = linkage.linkage_match_unlabelled(spark, sf001)
    truth = linkage.match_blocks_load(spark, sf001).select("source_file", "line_no", "matched")
    assert found.count() == truth.count()
    hits, predicted, matches, expected = found.join(truth, ["source_file", "line_no"]).agg(
        F.count_if(F.col("predicted") & F.col("matched")), F.count_if("predicted"), F.count_if("matched"), F.sum("probability")).first()
    assert hits >= 0.95 * predicted and hits >= 0.9 * matches
    assert abs(expected - matches) <= 0.15 * matches


def test_missing_scores_are_no_evidence(spark):
    high, low, gone = [1.0] * 9, [0.0] * 9, [None] * 9
    pairs = spark.createDataFrame([(s,) for s in [high] * 20 + [low] * 180 + [gone] * 5], "scores array<double>")
    mixture = fit_match_mixture(pairs)
    got = {r.scores and r.scores[0]: r for r in predict_unlabelled(mixture, pairs).distinct().collect()}
    assert got[1.0].predicted and got[1.0].probability > 0.99
    assert got[0.0].probability < 0.01
    assert got[None].probability == pytest.approx(mixture.share) == pytest.approx(0.1, abs=0.01)


def test_unlabelled_matching_without_pairs(spark):
    pairs = spark.createDataFrame([], "scores array<double>")
    assert predict_unlabelled(fit_match_mixture(pairs), pairs).collect() == []
