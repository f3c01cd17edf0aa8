"""What launches earn, and where buyers are lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.functions.json_body import STARTUP_TOPIC
from shoppulse.operators import buyers as B
from shoppulse.operators import logs as L
from shoppulse.operators import orders as O
from shoppulse.session import use_utc
from shoppulse.sources import tables as T


def order_launch_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with the launch that last brought its buyer in, to see what channels, areas and versions earn."""
    use_utc(spark)
    launches = L.bodies(T.app_logs(spark, data_dir), ["uid", "ch", "area", "os", "vs"]).where(f"topic = '{STARTUP_TOPIC}'")
    return B.launch_credit(O.placed_orders(T.db_changes(spark, data_dir)), launches)


def purchase_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts per day that launch the app, click an item, fill the cart, order and pay."""
    use_utc(spark)
    changes = T.db_changes(spark, data_dir)
    return B.daily_funnel(L.bodies(T.app_logs(spark, data_dir), ["uid", "evid"]), O.placed_orders(changes), O.payments(changes))
