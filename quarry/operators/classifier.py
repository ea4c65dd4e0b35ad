"""A logistic-regression match classifier over the nine comparison scores."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.constants import MATCH_SCORE_NAMES


def features(pairs: DataFrame) -> DataFrame:
    """Each score (0 when missing) and a missing flag per score, as numeric columns."""
    cols = []
    for i in range(len(MATCH_SCORE_NAMES)):
        v = F.get(F.col("scores"), i)
        cols.append(F.coalesce(v, F.lit(0.0)).alias(f"s{i}"))
        cols.append(v.isNull().cast("double").alias(f"m{i}"))
    return pairs.select("*", *cols)


def _feature_names() -> list[str]:
    return [f"{p}{i}" for i in range(len(MATCH_SCORE_NAMES)) for p in ("s", "m")]


def fit_match_model(train: DataFrame, reg: float = 0.0, max_iter: int = 100) -> PipelineModel:
    """Fit on labelled pairs; distributed training with Spark ML."""
    data = features(train).withColumn("label", F.col("matched").cast("double"))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=_feature_names(), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=max_iter),
    ])
    return pipe.fit(data)


def predict_matches(model: PipelineModel, pairs: DataFrame) -> DataFrame:
    """Add ``probability`` of a match and ``predicted`` (probability >= 0.5)."""
    out = model.transform(features(pairs))
    p = F.get(vector_to_array("probability"), 1)
    return out.select(*pairs.columns, p.alias("probability"), (p >= 0.5).alias("predicted"))
