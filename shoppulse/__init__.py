"""shoppulse: real-time shop analytics on Apache Spark.

App logs and the shop database's change feed go in; daily active devices,
coupon-abuse alerts, an order table and dashboard answers come out. Every job
is a DataFrame plan shared by batch and Structured Streaming runs.
"""

__version__ = "0.1.0"
