"""Model jobs: the coupon-abuse classifier and the hourly revenue forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators import models as M
from shoppulse.operators import revenue as R
from shoppulse.operators.reviews import latest_verdicts
from shoppulse.plans.logs import device_logs
from shoppulse.plans.orders import order_table
from shoppulse.session import job_dir
from shoppulse.sources import tables as T


def abuse_device_classifier(spark: SparkSession, data_dir: str,
                            model_path: str | None = None) -> DataFrame:
    """mid, fraud_score in [0, 1] for every device; the trained model is saved."""
    logs = device_logs(spark, data_dir, extra=["evid"])
    feats = M.device_features(logs)
    lab = M.labels(latest_verdicts(T.device_reviews(spark, data_dir)))
    path = model_path or job_dir(spark, "abuse_model")
    return M.train_and_score(feats, lab, path)


def hourly_revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of the day after the order history ends: forecast amount and a band."""
    hourly = R.hourly(order_table(spark, data_dir))
    return M.hourly_forecast(hourly)
