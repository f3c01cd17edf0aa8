"""Device, account and traffic profiles over the whole log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.json_body import EVENT_TOPIC
from shoppulse.operators import devices as DV
from shoppulse.operators import logs as L
from shoppulse.operators import related as RL
from shoppulse.operators.graph import connected_components, spread_risk
from shoppulse.operators.reviews import latest_verdicts
from shoppulse.operators.sketches import frequent_items
from shoppulse.plans.logs import device_logs
from shoppulse.session import use_utc
from shoppulse.sources import tables as T


def _events(spark: SparkSession, data_dir: str, extra: list[str], dedup: bool) -> DataFrame:
    use_utc(spark)
    ev = L.events(T.app_logs(spark, data_dir), extra=extra)
    return L.one_per_seq(ev) if dedup else ev


def device_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return DV.activity_summary(device_logs(spark, data_dir))


def device_daily_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return DV.daily_accounts(device_logs(spark, data_dir))


def account_device_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    return DV.account_fanout(device_logs(spark, data_dir))


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of every device; the logs are parsed once, into a stored summary per account and half hour."""
    return DV.sessions_of_slots(DV.account_slots(device_logs(spark, data_dir)).checkpoint())


def event_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return DV.event_counts(_events(spark, data_dir, [], dedup=True))


def page_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return DV.page_transitions(_events(spark, data_dir, ["pgid", "npgid"], dedup=True))


def top_coupon_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return DV.top_coupon_items(_events(spark, data_dir, ["itemid"], dedup=True), k)


def approx_coupon_accounts_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    ev = _events(spark, data_dir, [], dedup=False)
    coupons = ev.where((F.col("evid") == "coupon") & F.col("uid").isNotNull())
    # Devices have few accounts, so exact counts cost less than a sketch for each.
    return coupons.groupBy("mid").agg(F.count_distinct("uid").cast("double").alias("accounts_estimate"))


def approx_top_items(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    ev = _events(spark, data_dir, ["itemid"], dedup=True)
    coupons = ev.where((F.col("evid") == "coupon") & F.col("itemid").isNotNull())
    return frequent_items(coupons.select("itemid"), min_share)


def _account_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Devices and accounts as nodes (``mid:...``, ``uid:...``), linked once where they share a log."""
    pairs = device_logs(spark, data_dir, dedup=False).select("mid", "uid").distinct().checkpoint()
    linked = pairs.where(F.col("uid").isNotNull())
    mids = pairs.select(F.concat(F.lit("mid:"), "mid").alias("node"))
    uids = linked.select(F.concat(F.lit("uid:"), "uid").alias("node"))
    edges = linked.select(F.concat(F.lit("mid:"), "mid").alias("a"), F.concat(F.lit("uid:"), "uid").alias("b"))
    return mids.unionByName(uids).distinct(), edges


def account_device_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rings of accounts and devices: connected components of the account-device graph."""
    return connected_components(*_account_graph(spark, data_dir))


def fraud_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device's risk of being an accomplice: what flows to it from fraud devices over shared accounts."""
    nodes, edges = _account_graph(spark, data_dir)
    verdicts = latest_verdicts(T.device_reviews(spark, data_dir)).select(F.concat(F.lit("mid:"), "mid").alias("node"), "verdict")
    judged = nodes.join(verdicts, "node", "left")
    start = F.when(F.col("verdict") == "fraud", F.lit(1.0)).otherwise(F.lit(0.0))
    risks = spread_risk(judged.select("node", start.alias("start")), edges)
    return (risks.where(F.col("node").startswith("mid:")).join(verdicts, "node", "left")
            .select(F.substring("node", 5, 1 << 30).alias("mid"), "verdict", "risk"))


def related_items(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """For every item the k items that devices most often act on in the same session."""
    logs = device_logs(spark, data_dir, dedup=False, extra=["itemid"])
    item = F.when(F.col("topic") == EVENT_TOPIC, F.col("itemid"))
    return RL.related_items(RL.session_items(logs.withColumn("itemid", item)), k)
