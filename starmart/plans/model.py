"""Predicting a flight's arrival delay from the loaded star.

Features: carrier, origin and destination airport (one-hot on their surrogate
ids), month and day of week (one-hot), and the departure delay.  The model is
a linear regression solved by the normal equations, which Spark computes in
one distributed pass (a feature-by-feature Gram matrix summed across tasks),
so training cost grows linearly with the flights and the model size only with
the number of carriers and airports.

Rows are split into training and held-out sets by a hash of ``ROW_NUM``, so
the split is the same on every run and under task retries; copies of one
record always fall on the same side.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import weekday_from_monday

CATEGORICAL = ("airline_id", "origin_airport_id", "destination_airport_id", "month", "day_of_week")
LABEL = "ARRIVAL_DELAY"
HOLDOUT_PERCENT = 20


def model_frame(loaded: DataFrame, holdout_percent: int = HOLDOUT_PERCENT) -> DataFrame:
    """Features, label and split (``train``/``test``) of every loaded flight."""
    bucket = F.pmod(F.xxhash64("ROW_NUM"), F.lit(100))
    return loaded.select(
        *[F.col(c).cast(T.DoubleType()).alias(c) for c in CATEGORICAL[:3]],
        F.month("date").cast(T.DoubleType()).alias("month"),
        weekday_from_monday("date").cast(T.DoubleType()).alias("day_of_week"),
        F.col("DEPARTURE_DELAY").cast(T.DoubleType()).alias("departure_delay"),
        F.col(LABEL).cast(T.DoubleType()).alias("label"),
        F.when(bucket < holdout_percent, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def delay_pipeline(reg_param: float = 1e-3) -> Pipeline:
    encoded = [f"{c}_vec" for c in CATEGORICAL]
    return Pipeline(stages=[
        OneHotEncoder(inputCols=list(CATEGORICAL), outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=[*encoded, "departure_delay"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", solver="l-bfgs",
                         regParam=reg_param, elasticNetParam=0.0),
    ])


def fit(frame: DataFrame, reg_param: float = 1e-3) -> PipelineModel:
    """Fit on the training split.

    Fitting reads the rows more than once (the one-hot category sizes, then
    the regression's pass), so the training rows are kept for the duration of
    the fit and released afterwards.
    """
    train = frame.where(F.col("split") == "train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return delay_pipeline(reg_param).fit(train)
    finally:
        train.unpersist()


def evaluate(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """Per split: rows, RMSE, MAE and R² of the model, and the RMSE of always
    predicting the training mean (the bar the model has to clear).

    One aggregate per split gives the sums everything is computed from; the
    training mean reaches the other split through a window over the two
    aggregated rows.
    """
    y = F.col("label")
    err = F.col("prediction") - y
    sums = (model.transform(frame).groupBy("split")
                 .agg(F.count(F.lit(1)).cast(T.LongType()).alias("rows"),
                      F.sum(err * err).alias("sse"), F.sum(F.abs(err)).alias("sae"),
                      F.sum(y).alias("sy"), F.sum(y * y).alias("syy")))
    n = F.col("rows")
    train_mean = F.max(F.when(F.col("split") == "train", F.col("sy") / n)).over(Window.partitionBy())
    sums = sums.withColumn("train_mean", train_mean)
    m = F.col("train_mean")
    baseline_sse = F.col("syy") - F.lit(2.0) * m * F.col("sy") + n * m * m
    sst = F.col("syy") - F.col("sy") * F.col("sy") / n
    return sums.select(
        "split", "rows",
        F.sqrt(F.col("sse") / n).alias("rmse"),
        (F.col("sae") / n).alias("mae"),
        (F.lit(1.0) - F.col("sse") / sst).alias("r2"),
        F.sqrt(F.greatest(baseline_sse, F.lit(0.0)) / n).alias("baseline_rmse")).orderBy("split")


def train_and_evaluate(loaded: DataFrame, reg_param: float = 1e-3,
                       save_to: str | None = None) -> DataFrame:
    """Fit on the training split, optionally save the fitted pipeline, and
    return the per-split metrics."""
    frame = model_frame(loaded)
    model = fit(frame, reg_param)
    if save_to:
        model.write().overwrite().save(save_to)
    return evaluate(model, frame)


def load_model(path: str) -> PipelineModel:
    """A pipeline saved by ``train_and_evaluate``; ``transform(model_frame(...))`` scores flights."""
    return PipelineModel.load(path)
