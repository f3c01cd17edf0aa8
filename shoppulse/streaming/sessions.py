"""Device sessions kept up to date live, also when logs land late.

Logs are stored once, by day. A batch cuts its own logs into sessions. Where these lie in or near
sessions of earlier batches, it takes all logs of the spans from the store and cuts them again. So a
late log can extend a session, open one or join two; sessions that no longer exist are marked as gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.functions.times import utc_day
from shoppulse.operators import devices as D
from shoppulse.operators import logs as L
from shoppulse.sinks import serving
from shoppulse.sinks.serving import ServingTable
from shoppulse.streaming.jobs import distinct_values, start_batches

SESSION_COLUMNS = ["mid", "session_start", "session_end", "logs", "launches", "accounts"]


def session_logs(out_dir: str) -> ServingTable:
    """Logs with a device: seq, mid, received_at, topic, uid. Copies of a log lie on the same day."""
    return ServingTable(f"{out_dir}/session_logs", ("log_date", "seq"), "log_date")


def sessions(out_dir: str) -> ServingTable:
    """Sessions by device and start, as the last batch that touched them left them; gone ones have no logs."""
    return ServingTable(f"{out_dir}/sessions", ("session_start", "mid"), "start_date", ("batch",))


def _days(spans: DataFrame) -> list[str]:
    """The days from the first to the last moment of every span."""
    days = F.explode(F.sequence(F.to_date("low"), F.to_date("high")))
    return [str(d) for d in distinct_values(spans.select(days.alias("day")), "day")]


def device_sessions_stream(raw: DataFrame, out_dir: str, checkpoint: str,
                           trigger: str | None = "5 seconds", gap_ms: int = D.SESSION_GAP_MS) -> StreamingQuery:
    """Keep the session table in out_dir equal to the sessions of all logs read so far."""
    stored, table = session_logs(out_dir), sessions(out_dir)
    gap = F.make_dt_interval(secs=F.lit(gap_ms / 1000))

    def batch(df: DataFrame, batch_id: int) -> None:
        spark, kept = df.sparkSession, []

        def keep(rows: DataFrame) -> DataFrame:
            kept.append(rows.persist())
            return kept[-1]

        new = keep(L.one_per_seq(L.device_logs(df).select("seq", "mid", "received_at", "topic", "uid", "log_date")))
        serving.write_batch(new, stored, batch_id)
        rows = own = keep(D.sessions(new, gap_ms, keep).select(*SESSION_COLUMNS))
        spans = own.select("mid", F.col("session_start").alias("low"), F.col("session_end").alias("high"))
        known = serving.lookup(spark, table, spans.select("mid"), below=batch_id)
        if known is not None:
            known = known.where(F.col("logs") > 0)
            touched = keep(known.join(spans, "mid").where((F.col("session_start") <= F.col("high") + gap)
                                                          & (F.col("session_end") >= F.col("low") - gap)))
            wider = touched.groupBy("mid", "low", "high").agg(F.min("session_start").alias("_low"), F.max("session_end").alias("_high"))
            near = keep(wider.select("mid", F.least("low", "_low").alias("low"), F.greatest("high", "_high").alias("high")))
            days = _days(near)
            if days:
                logs = serving.read(spark, stored, days, below=batch_id + 1).join(near, "mid").where(
                    F.col("received_at").between(F.col("low"), F.col("high"))).drop("low", "high")
                found = keep(D.sessions(L.one_per_seq(logs), gap_ms, keep).select(*SESSION_COLUMNS))
                joined = touched.select("mid", F.col("low").alias("session_start")).distinct()
                apart = own.join(joined, ["mid", "session_start"], "left_anti")
                gone = (touched.select("mid", "session_start").distinct()
                        .join(found, ["mid", "session_start"], "left_anti").select("mid", "session_start"))
                rows = apart.unionByName(found).unionByName(gone.withColumn("logs", F.lit(0).cast("long")), allowMissingColumns=True)
        serving.write_batch(rows.select("*", F.lit(batch_id).alias("batch"), utc_day(F.col("session_start")).alias("start_date")),
                            table, batch_id)
        for frame in kept:
            frame.unpersist()

    return start_batches(raw, batch, checkpoint, trigger)


def read_sessions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The session table: one row per session."""
    return serving.read(spark, sessions(out_dir)).where(F.col("logs") > 0).select(*SESSION_COLUMNS)
