"""Next-day demand model trained on the Gold feature table (Spark MLlib).

The model predicts the change from persistence (tomorrow equals today):
``prediction = total_energy_mwh + shrink * residual_model(features)``, where
the residual model is a least-squares linear regression on the differences
between the day's total and its other demand signals (the day's level with
completeness smoothed over recent rows, the 7-row mean, yesterday's total). The shrink factor is chosen by walk-forward
validation: the model is refit before each of ``folds`` consecutive blocks
of ``validation_days`` training dates and scored on the block, and the
shrink with the smallest worst-case ratio of its mean absolute error to
persistence's wins (shrink 0 is persistence itself, ratio 1 in every block),
so the model departs from persistence only when that helps in every block.
The last ``holdout_days`` distinct dates are held out and predicted.
Every held-out row gets a prediction: a missing total predicts 0 change
from 0, and missing signals contribute nothing.
"""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridhouse.operators import gold
from gridhouse.settings import DEFAULT_AS_OF
from gridhouse.sources.sinks import publish, read_published
from gridhouse.sources.workspace import run_dir

FEATURES = [c for c in gold.ML_FEATURE_COLUMNS if c not in ("facility_id", "date", "target_next_day_demand_mwh")]
LABEL = "target_next_day_demand_mwh"
PREDICTION = "predicted_next_day_demand_mwh"
# Differences between today's total and other demand signals of the same facility;
# a missing signal carries no information beyond persistence, so it counts as 0.
# "_d_level" is today's hourly mean times the facility's typical number of reported
# hours (mean of total / hourly mean over this and up to 6 previous rows): the day's
# level with its completeness smoothed, since reporting gaps do not persist.
SIGNAL_SOURCES = {"_d_level": "_level", "_d_rolling": "demand_rolling_7d_avg", "_d_lag1": "energy_demand_lag_1d"}


def _signals() -> dict[str, Column]:
    total = F.col("total_energy_mwh")
    return {name: F.coalesce(F.col(src) - total, F.lit(0.0)) for name, src in SIGNAL_SOURCES.items()}
SHRINKS = (0.0, 0.25, 0.5, 0.75, 1.0)


def _cores(spark: SparkSession) -> int:
    try:
        return max(1, int(spark.sparkContext.defaultParallelism))
    except Exception:
        return int(spark.conf.get("spark.sql.shuffle.partitions", "8"))


def _materialized(df: DataFrame) -> DataFrame:
    """Checkpoint the predictions (reliable, in the session's checkpoint folder) so the cache can go."""
    return df.checkpoint(eager=True)


def _first_of_last_dates(df: DataFrame, last_n: int):
    """The earliest of the last ``last_n`` distinct dates."""
    dates = df.select("date").distinct().orderBy(F.col("date").desc()).limit(last_n)
    return dates.agg(F.min("date")).collect()[0][0]


def _prepare(df: DataFrame) -> DataFrame:
    typed = df.select(
        "facility_id", "date", *[F.col(c).cast("double").alias(c) for c in FEATURES], F.col(LABEL).cast("double").alias(LABEL)
    )
    recent = Window.partitionBy("facility_id").orderBy("date").rowsBetween(-6, 0)
    hours = F.try_divide(F.col("total_energy_mwh"), F.col("avg_hourly_demand_mwh"))
    typed = typed.withColumn("_level", F.col("avg_hourly_demand_mwh") * F.avg(hours).over(recent))
    return typed.withColumns(_signals()).withColumn("_residual", F.col(LABEL) - F.col("total_energy_mwh"))


def _pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=list(SIGNAL_SOURCES), outputCol="_features", handleInvalid="keep")
    # Least squares solved in one pass over the rows (normal equations of a
    # handful of signals), so a fit is one Spark job, not one per iteration.
    model = LinearRegression(
        featuresCol="_features", labelCol="_residual", predictionCol="_res_hat",
        loss="squaredError", solver="normal", fitIntercept=False, regParam=0.0,
    )
    return Pipeline(stages=[assembler, model])


def _with_residual(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    if model is None:
        return df.withColumn("_res_hat", F.lit(0.0))
    return model.transform(df)


def _prediction(shrink: float) -> Column:
    return F.coalesce(F.col("total_energy_mwh"), F.lit(0.0)) + F.lit(shrink) * F.coalesce(F.col("_res_hat"), F.lit(0.0))


def _maes(scored: DataFrame, shrinks) -> dict[float, float]:
    """Mean absolute error of every shrink factor, in one aggregation."""
    row = scored.agg(
        *[F.avg(F.abs(_prediction(s) - F.col(LABEL))).alias(f"s{i}") for i, s in enumerate(shrinks)]
    ).collect()[0]
    return {s: (float("inf") if row[f"s{i}"] is None else float(row[f"s{i}"])) for i, s in enumerate(shrinks)}


def _validation_blocks(train: DataFrame, folds: int, block_days: int) -> list:
    """Start dates of up to ``folds`` consecutive blocks of ``block_days`` dates, oldest first."""
    dates = [r[0] for r in train.select("date").distinct().orderBy(F.col("date").desc()).limit(folds * block_days + 1).collect()]
    starts = []
    for k in range(1, folds + 1):
        if len(dates) > k * block_days:
            starts.append(dates[k * block_days - 1])
    return sorted(starts)


def train_and_predict(
    features: DataFrame, holdout_days: int = 14, validation_days: int = 14, folds: int = 3
) -> tuple[DataFrame, dict]:
    """(held-out predictions, model info with metrics) for the next-day demand model."""
    # One row per facility-day: keep it in at most as many partitions as the session has
    # cores, so the repeated fits and scores do not schedule hundreds of near-empty tasks.
    rows = _prepare(features.where(F.col(LABEL).isNotNull()))
    rows = rows.coalesce(_cores(rows.sparkSession)).persist()
    holdout_start = _first_of_last_dates(rows, holdout_days)
    train = rows.where(F.col("date") < holdout_start)
    test = rows.where(F.col("date") >= holdout_start)

    starts = _validation_blocks(train, folds, validation_days)
    ratios: dict[float, list[float]] = {s: [] for s in SHRINKS}
    for i, start in enumerate(starts):
        end = starts[i + 1] if i + 1 < len(starts) else holdout_start
        fit_part = train.where(F.col("date") < start)
        block = train.where((F.col("date") >= start) & (F.col("date") < end))
        if fit_part.isEmpty() or block.isEmpty():
            continue
        maes = _maes(_with_residual(_pipeline().fit(fit_part), block), SHRINKS)
        base = maes[0.0]
        for s in SHRINKS:
            ratios[s].append(maes[s] / base if base > 0 else (1.0 if maes[s] == 0 else float("inf")))
    worst = {s: max(r) for s, r in ratios.items() if r}
    shrink = min(worst, key=lambda s: (worst[s], s)) if worst else 0.0
    model = None if train.isEmpty() else _pipeline().fit(train)
    predicted = _with_residual(model, test).withColumn(PREDICTION, _prediction(shrink))
    out = predicted.select("facility_id", "date", F.col(LABEL).alias("actual"), F.col(PREDICTION).cast("double"))
    out = _materialized(out)
    rows.unpersist()
    info = {
        "model": "persistence" if model is None or shrink == 0.0 else "linear_residual",
        "shrink": shrink,
        "training_cutoff_date": str(holdout_start),
        "validation_block_starts": [str(d) for d in starts],
        "worst_block_mae_ratio": {str(s): v for s, v in worst.items()},
        "model_object": model,
    }
    return out, info


def demand_forecast_model_job(
    spark: SparkSession, source_dir: str, as_of: datetime = DEFAULT_AS_OF, output_root: str | None = None
) -> DataFrame:
    """Train on the Gold feature table, store the model with cut-off and metrics, return held-out predictions."""
    from gridhouse.plans.layers import ml_features_job

    root = output_root or run_dir(spark, "demand_forecast_model")
    features = ml_features_job(spark, source_dir, as_of, output_root=root)
    predictions, info = train_and_predict(features)
    model = info.pop("model_object")
    publish(predictions, root, "demand_predictions")
    out = read_published(spark, root, "demand_predictions")
    holdout = out.agg(F.avg(F.abs(F.col(PREDICTION) - F.col("actual")))).collect()[0][0]
    info["holdout_mae"] = None if holdout is None else float(holdout)
    if model is not None:
        model.write().save(f"{root}/model/pipeline")
    publish(spark.createDataFrame([(str(info),)], "metrics string"), root, "model_metrics")
    return out
