"""Learned and statistical models over the logs and orders.

The abuse classifier learns from manual reviews which devices behave like coupon
farms. Features are per-device aggregates computed by Spark; the model is an
MLlib pipeline, so training and scoring are distributed. Labelled devices are
scored out of fold: each fold's model never sees the labels it scores.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.json_body import STARTUP_TOPIC

FEATURES = ["logs", "launches", "events", "accounts", "active_days", "coupons",
            "coupon_accounts", "clicks", "guest_logs", "max_day_accounts",
            "max_day_coupon_accounts", "coupon_share", "click_share", "accounts_per_day",
            "logs_per_day"]
FOLDS = 5


def device_features(logs: DataFrame) -> DataFrame:
    """One row per mid with behaviour features (log-scaled counts and shares).

    logs: device logs one per seq with topic, mid, uid, evid and log_date.
    """
    is_coupon = F.coalesce(F.col("evid") == "coupon", F.lit(False))
    is_click = F.coalesce(F.col("evid") == "clickItem", F.lit(False))
    daily = logs.groupBy("mid", "log_date").agg(
        F.count_distinct("uid").alias("day_accounts"),
        F.count_distinct(F.when(is_coupon, F.col("uid"))).alias("day_coupon_accounts"))
    per_day = daily.groupBy("mid").agg(
        F.max("day_accounts").alias("max_day_accounts"),
        F.max("day_coupon_accounts").alias("max_day_coupon_accounts"))
    totals = logs.groupBy("mid").agg(
        F.count("*").alias("logs"),
        F.count(F.when(F.col("topic") == STARTUP_TOPIC, 1)).alias("launches"),
        F.count(F.when(F.col("topic") != STARTUP_TOPIC, 1)).alias("events"),
        F.count_distinct("uid").alias("accounts"),
        F.count_distinct("log_date").alias("active_days"),
        F.count(F.when(is_coupon, 1)).alias("coupons"),
        F.count_distinct(F.when(is_coupon, F.col("uid"))).alias("coupon_accounts"),
        F.count(F.when(is_click, 1)).alias("clicks"),
        F.count(F.when(F.col("uid").isNull(), 1)).alias("guest_logs"))
    f = totals.join(per_day, "mid")
    f = (f.withColumn("coupon_share", F.col("coupons") / F.col("logs"))
         .withColumn("click_share", F.col("clicks") / F.greatest(F.col("events"), F.lit(1)))
         .withColumn("accounts_per_day", F.col("accounts") / F.col("active_days"))
         .withColumn("logs_per_day", F.col("logs") / F.col("active_days")))
    counts = [c for c in FEATURES if c not in ("coupon_share", "click_share")]
    return f.select("mid", *[F.log1p(F.col(c).cast("double")).alias(c) for c in counts],
                    F.col("coupon_share").cast("double").alias("coupon_share"),
                    F.col("click_share").cast("double").alias("click_share"))


def labels(verdicts: DataFrame) -> DataFrame:
    """mid, label: 1.0 for fraud, 0.0 for ok."""
    return verdicts.select("mid", F.when(F.col("verdict") == "fraud", 1.0).otherwise(0.0)
                           .alias("label"))


def _pipeline() -> Pipeline:
    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                            regParam=0.01, standardization=True)
    return Pipeline(stages=[assemble, lr])


def _score(model: PipelineModel, df: DataFrame) -> DataFrame:
    out = model.transform(df)
    return out.select("mid", vector_to_array("probability")[1].alias("fraud_score"))


def train_and_score(features: DataFrame, labelled: DataFrame, model_path: str | None = None,
                    folds: int = FOLDS) -> DataFrame:
    """mid, fraud_score for every device.

    Labelled devices get the score of the fold model trained without them;
    unlabelled devices are scored by a model trained on all labels, which is
    saved to model_path for scoring new devices. Training passes over its rows many times, so
    they are stored first, in as few partitions as they fill.
    """
    features = features.checkpoint()
    data = features.join(labelled, "mid").withColumn("fold", F.abs(F.xxhash64("mid")) % folds).checkpoint()
    parts = []
    for k in range(folds):
        train = data.where(F.col("fold") != k)
        model = _pipeline().fit(train)
        parts.append(_score(model, data.where(F.col("fold") == k)))
    full = _pipeline().fit(data)
    if model_path:
        full.write().overwrite().save(model_path)
    unlabelled = features.join(labelled.select("mid"), "mid", "left_anti")
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    return scored.unionByName(_score(full, unlabelled))


def hourly_forecast(hourly: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Next day's order amount per hour: a mean over all days that counts recent ones more.

    hourly: create_date, create_hour, amount. The history ends at the latest valid date; a
    day's weight halves every ``half_life_days``, and hours without orders count as 0.
    Columns: forecast_date, hour, forecast_amount, low, high (mean minus and plus one
    weighted standard deviation, floored at 0) and days_used.
    """
    h = (hourly.withColumn("d", F.try_to_date("create_date", "yyyy-MM-dd"))
         .where(F.col("d").isNotNull() & F.col("create_hour").rlike("^[0-9]{2}$")))
    last = h.select(F.max("d")).scalar()
    grid = (h.select("d").distinct().select("d", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("h"))
            .select("d", F.lpad(F.col("h").cast("string"), 2, "0").alias("hour")))
    actual = h.groupBy("d", F.col("create_hour").alias("hour")).agg(F.sum("amount").alias("amount"))
    amount, weight = F.coalesce("amount", F.lit(0.0)), F.pow(F.lit(0.5), F.datediff(last, "d") / half_life_days)
    filled = grid.join(actual, ["d", "hour"], "left").select("hour", amount.alias("x"), weight.alias("w"))
    stats = filled.groupBy("hour").agg(
        (F.sum(F.col("w") * F.col("x")) / F.sum("w")).alias("mean"),
        (F.sum(F.col("w") * F.col("x") * F.col("x")) / F.sum("w")).alias("square"), F.count("*").alias("days_used"))
    spread = F.sqrt(F.greatest(F.col("square") - F.col("mean") * F.col("mean"), F.lit(0.0)))
    return stats.select(
        F.date_add(last, 1).cast("string").alias("forecast_date"), "hour", F.col("mean").alias("forecast_amount"),
        F.greatest(F.col("mean") - spread, F.lit(0.0)).alias("low"), (F.col("mean") + spread).alias("high"), "days_used")
