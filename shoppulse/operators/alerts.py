"""Coupon-abuse alerts over sliding event-time windows.

Rule: a device's 5-minute window (sliding by 5 seconds) alerts when its coupons
carry at least 3 distinct accounts and it holds no item click by anyone. An
alert's time is its window end; its id is mid + "_" + epoch minute, and one
document per id is stored, from the window with the latest end.

Every event lies in length/slide = 60 windows. The outputs that list every
window gather events by stretches of windows and spell out the windows last; the
rule itself is found by a sweep over the times at which accounts and clicks enter
and leave the window. Grouping keys always include the stretch or the hour, so a
device sending a third of all events still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.times import epoch_ms

WINDOW = "5 minutes"
SLIDE = "5 seconds"
WINDOW_MS = 5 * 60 * 1000
COUPON = "coupon"
CLICK = "clickItem"
MIN_ACCOUNTS = 3
SWEEP_MS = 60 * 60 * 1000


def _is(evid: str) -> F.Column:
    return F.coalesce(F.col("evid") == F.lit(evid), F.lit(False))


def windowed(events: DataFrame, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Each event once per sliding window holding it: adds window_start, window_end."""
    w = F.window("received_at", window, slide)
    return (events.select("*", w.alias("w"))
            .withColumn("window_start", F.col("w.start"))
            .withColumn("window_end", F.col("w.end")).drop("w"))


def _in_stretches(events: DataFrame, window: str, slide: str) -> DataFrame:
    """Each event once per stretch of windows that reaches it: adds first, last and stretch.

    Windows are numbered by their start; first and last are those that hold the event. A
    stretch has as many windows as hold one event, so an event lies in two at most.
    """
    length, step = _duration_ms(window), _duration_ms(slide)
    at, many = epoch_ms(F.col("received_at")), -(-length // step)
    numbered = events.select("*", (F.floor((at - length) / step) + 1).alias("first"), F.floor(at / step).alias("last"))
    return numbered.select("*", F.explode(F.sequence(
        F.floor(F.col("first") / many), F.floor(F.col("last") / many))).alias("stretch"))


def _windows_of(stretches: DataFrame, window: str, slide: str) -> DataFrame:
    """mid, start (epoch ms) and held for every window with entries, from the entries held by whole stretches."""
    length, step = _duration_ms(window), _duration_ms(slide)
    many = -(-length // step)

    def inside(entry: F.Column) -> F.Column:
        return (entry["first"] <= F.col("number")) & (entry["last"] >= F.col("number"))

    numbered = stretches.select("mid", "held", F.explode(F.sequence(
        F.col("stretch") * many, F.col("stretch") * many + (many - 1))).alias("number"))
    return numbered.where(F.exists("held", inside)).select(
        "mid", (F.col("number") * step).alias("start"), F.filter("held", inside).alias("held"))


def window_counts(events: DataFrame, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """mid, window_start, window_end, n_events for every (device, window) with events.

    Events that lie in the same windows are counted first, so what a stretch holds stays small
    however busy the device is.
    """
    counts = (_in_stretches(events.select("mid", "received_at"), window, slide)
              .groupBy("mid", "stretch", "first", "last").agg(F.count("*").alias("n")))
    stretches = counts.groupBy("mid", "stretch").agg(F.collect_list(F.struct("first", "last", "n")).alias("held"))
    total = F.aggregate("held", F.lit(0).cast("long"), lambda n, entry: n + entry["n"])
    return _windows_of(stretches, window, slide).select(
        "mid", F.timestamp_millis("start").alias("window_start"),
        F.timestamp_millis(F.col("start") + _duration_ms(window)).alias("window_end"), total.alias("n_events"))


def _coupon_uid() -> F.Column:
    return F.when(_is(COUPON), F.col("uid"))


def _coupon_item() -> F.Column:
    return F.when(_is(COUPON), F.col("itemid"))


def evidence_aggs() -> list[F.Column]:
    """uids, item_ids (sorted distinct, nulls ignored), events (by time, seq), has_click."""
    ordered = F.sort_array(F.collect_list(
        F.when(F.col("evid").isNotNull(), F.struct("received_at", "seq", "evid"))))
    return [F.array_sort(F.collect_set(_coupon_uid())).alias("uids"),
            F.array_sort(F.collect_set(_coupon_item())).alias("item_ids"),
            F.transform(ordered, lambda s: s["evid"]).alias("events"),
            F.coalesce(F.bool_or(_is(CLICK)), F.lit(False)).alias("has_click")]


def evidence(events: DataFrame, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Per (mid, window): window_end (epoch ms), uids, item_ids, events, has_click.

    Events are gathered by device and stretch of windows, in order, and the windows are cut
    from there: an event is moved twice at most, not once for each window.
    """
    cols = events.select("seq", "received_at", "mid", "uid", "evid", "itemid")
    stretches = _in_stretches(cols, window, slide).groupBy("mid", "stretch").agg(F.sort_array(F.collect_list(
        F.struct("received_at", "seq", "first", "last", "evid", "uid", "itemid"))).alias("held"))

    def of_coupons(name: str) -> F.Column:
        taken = F.filter("held", lambda e: e["evid"].eqNullSafe(COUPON) & e[name].isNotNull())
        return F.array_sort(F.array_distinct(F.transform(taken, lambda e: e[name])))

    return _windows_of(stretches, window, slide).select(
        "mid", (F.col("start") + _duration_ms(window)).alias("window_end"),
        of_coupons("uid").alias("uids"), of_coupons("itemid").alias("item_ids"),
        F.transform(F.filter("held", lambda e: e["evid"].isNotNull()), lambda e: e["evid"]).alias("events"),
        F.exists("held", lambda e: e["evid"].eqNullSafe(CLICK)).alias("has_click"))


def alerting_windows(events: DataFrame, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """mid, window_end (epoch ms), n_uids for every window that breaks the rule.

    A coupon of an account begins to count in the first window that holds it and ends with the
    last. An account's overlapping stretches are cut, so at any window as many are open as it has
    distinct accounts; clicks are followed in the same way. A sweep over their edges gives the
    spans that break the rule, and only those are spelled out as windows.
    """
    length, step = _duration_ms(window), _duration_ms(slide)
    at = epoch_ms(F.col("received_at"))
    kind = F.when(_is(CLICK), F.lit(None).cast("string")).otherwise(F.col("uid"))
    counted = events.where(_is(CLICK) | (_is(COUPON) & F.col("uid").isNotNull()))
    held = counted.select("mid", _is(CLICK).alias("click"), kind.alias("uid"), F.floor(at / step).alias("last"),
                          (F.floor((at - length) / step) + 1).alias("first")).distinct()
    own = Window.partitionBy("mid", "click", "uid").orderBy("last", "first")
    held = held.withColumn("first", F.greatest("first", F.lag("last").over(own) + 1)).where(F.col("first") <= F.col("last"))

    # Spans are cut at the hour, so that a busy device is swept in many tasks.
    part = SWEEP_MS // step
    pieces = held.select("mid", "click", "first", "last", F.explode(F.sequence(
        F.floor(F.col("first") / part), F.floor(F.col("last") / part))).alias("part"))
    edges = pieces.select("mid", "part", "click", F.explode(F.array(
        F.struct(F.greatest("first", F.col("part") * part).alias("at"), F.lit(1).alias("open")),
        F.struct((F.least(F.col("last") + 1, (F.col("part") + 1) * part)).alias("at"), F.lit(-1).alias("open")))).alias("edge"))
    edges = edges.groupBy("mid", "part", F.col("edge.at").alias("at")).agg(
        F.sum(F.when(~F.col("click"), F.col("edge.open")).otherwise(0)).alias("uids"),
        F.sum(F.when(F.col("click"), F.col("edge.open")).otherwise(0)).alias("clicks"))
    sweep = Window.partitionBy("mid", "part").orderBy("at")
    spans = edges.select("mid", "at", F.lead("at").over(sweep).alias("until"), F.sum("uids").over(sweep).alias("n_uids"),
                         F.sum("clicks").over(sweep).alias("n_clicks"))
    broken = spans.where((F.col("n_uids") >= MIN_ACCOUNTS) & (F.col("n_clicks") == 0))
    return broken.select("mid", F.explode(F.sequence("at", F.col("until") - 1)).alias("start"), "n_uids").select(
        "mid", (F.col("start") * step + length).alias("window_end"), F.col("n_uids").cast("int").alias("n_uids"))


def minute_key(mid: F.Column, ts_ms: F.Column) -> F.Column:
    """Alert document id: device, underscore, epoch minute of the alert time."""
    return F.concat(mid, F.lit("_"), F.floor(ts_ms / 60000).cast("string"))


def keyed(windows: DataFrame) -> DataFrame:
    """mid, window_end, alert_id."""
    return windows.select("mid", "window_end",
                          minute_key(F.col("mid"), F.col("window_end")).alias("alert_id"))


def once_per_minute(windows: DataFrame) -> DataFrame:
    """alert_id, mid, ts: per id the latest window end among its alerting windows."""
    k = keyed(windows)
    return k.groupBy("alert_id", "mid").agg(F.max("window_end").alias("ts"))


def alert_documents(events: DataFrame, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """Stored alerts: alert_id, mid, uids, item_ids, events, ts.

    The rule first finds each id's last alerting window from narrow rows; evidence is
    then gathered for those windows only, matched to events by device and minute.
    """
    length = _duration_ms(window)
    cols = events.select("seq", "received_at", "mid", "uid", "evid", "itemid")
    kept = once_per_minute(alerting_windows(cols, window, slide))
    reach = kept.withColumn("minute", F.explode(F.sequence(
        F.floor((F.col("ts") - length) / 60000), F.floor((F.col("ts") - 1) / 60000))))
    at = epoch_ms(F.col("received_at"))
    held = (cols.withColumn("at", at).withColumn("minute", F.floor(at / 60000)).join(reach, ["mid", "minute"])
            .where((F.col("at") >= F.col("ts") - length) & (F.col("at") < F.col("ts"))))
    return (held.groupBy("alert_id", "mid", "ts").agg(*evidence_aggs())
            .select("alert_id", "mid", "uids", "item_ids", "events", "ts"))


def raised_by(events: DataFrame, window: str = WINDOW, slide: str = SLIDE) -> DataFrame:
    """alert_id, mid, raised_seq: the earliest log by which one of the alert's windows held enough accounts.

    Windows meet coupons by device and stretches of the window's length. Of each window, only the
    first log of the deciding account is kept.
    """
    length = _duration_ms(window)
    broken = alerting_windows(events, window, slide).select("mid", "window_end", F.explode(F.sequence(
        F.floor((F.col("window_end") - length) / length), F.floor((F.col("window_end") - 1) / length))).alias("stretch"))
    coupons = events.where(_is(COUPON) & F.col("uid").isNotNull()).select(
        "mid", "uid", "seq", epoch_ms(F.col("received_at")).alias("at"), F.floor(epoch_ms(F.col("received_at")) / length).alias("stretch"))
    held = broken.join(coupons, ["mid", "stretch"]).where(
        (F.col("at") >= F.col("window_end") - length) & (F.col("at") < F.col("window_end")))
    firsts = held.groupBy("mid", "window_end", "uid").agg(F.min("seq").alias("seq"))
    nth = F.row_number().over(Window.partitionBy("mid", "window_end").orderBy("seq"))
    complete = firsts.withColumn("nth", nth).where(F.col("nth") <= MIN_ACCOUNTS).where(F.col("nth") == MIN_ACCOUNTS)
    return (complete.groupBy(minute_key(F.col("mid"), F.col("window_end")).alias("alert_id"), "mid")
            .agg(F.min("seq").alias("raised_seq")))


def daily_alerts(docs: DataFrame) -> DataFrame:
    """alert_date, alerts, devices per UTC date of the alert time."""
    d = docs.select(F.date_format(F.timestamp_millis(F.col("ts")), "yyyy-MM-dd")
                    .alias("alert_date"), "mid")
    return d.groupBy("alert_date").agg(F.count("*").alias("alerts"),
                                       F.count_distinct("mid").alias("devices"))


def device_ranking(docs: DataFrame, k: int = 20) -> DataFrame:
    """rank, mid, alerts for the k devices with most stored alerts (ties by mid)."""
    per = docs.groupBy("mid").agg(F.count("*").alias("alerts"))
    top = per.orderBy(F.col("alerts").desc(), F.col("mid").asc()).limit(k)
    w = Window.orderBy(F.col("alerts").desc(), F.col("mid").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "mid", "alerts")


def merge_index(new_docs: DataFrame, index: DataFrame) -> DataFrame:
    """The alert index after upserting new documents by id.

    New documents replace any with their id; an existing id not in the new set
    keeps one document (largest ts, then largest uids, item_ids, events); documents
    without an id are appended, repeats included. Merging twice gives the same index.
    """
    columns = ["doc_id", "mid", "uids", "item_ids", "events", "ts"]
    with_id = (new_docs.withColumnRenamed("alert_id", "doc_id").select(*columns, F.lit(True).alias("new"))
               .unionByName(index.where(F.col("doc_id").isNotNull()).select(*columns, F.lit(False).alias("new"))))
    best = (with_id.groupBy("doc_id")
            .agg(F.max(F.struct("new", "ts", "uids", "item_ids", "events", "mid")).alias("d"))
            .select("doc_id", "d.mid", "d.uids", "d.item_ids", "d.events", "d.ts",
                    F.when(F.col("d.new"), "new").otherwise("kept").alias("source")))
    appended = index.where(F.col("doc_id").isNull()).select(*columns, F.lit("appended").alias("source"))
    return best.unionByName(appended)


def compacted(writes: DataFrame) -> DataFrame:
    """The index that many writes add up to: write_id, doc_id, mid, uids, item_ids, events, ts.

    Each id keeps its last write; every write without an id stays. A write delivered again
    counts once. Writes without an id are grouped by themselves, so no task gathers them.
    """
    columns = ["write_id", "doc_id", "mid", "uids", "item_ids", "events", "ts"]
    key = F.when(F.col("doc_id").isNull(), F.col("write_id"))
    return (writes.groupBy("doc_id", key.alias("own")).agg(F.max(F.struct(*[c for c in columns if c != "doc_id"])).alias("d"))
            .select(*[F.col(c if c == "doc_id" else f"d.{c}") for c in columns]))


def account_orders(alerts: DataFrame, orders: DataFrame) -> DataFrame:
    """uid, alerts, devices, orders, amount of every account that an alert names."""
    named = (alerts.select("alert_id", "mid", F.explode("uids").alias("uid")).groupBy("uid")
             .agg(F.count_distinct("alert_id").alias("alerts"), F.count_distinct("mid").alias("devices")))
    spent = orders.groupBy(F.col("user_id").alias("uid")).agg(
        F.count("*").alias("orders"), F.sum("amount").cast("double").alias("amount"))
    return named.join(spent, "uid", "left").select(
        "uid", "alerts", "devices", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), "amount")


def burst_devices(events: DataFrame) -> DataFrame:
    """Per (log_date, mid) with 3+ distinct coupon accounts that day: coupon_accounts, clicks."""
    e = events.select("seq", "log_date", "mid", "uid", "evid").dropDuplicates(["seq"])
    agg = e.groupBy("log_date", "mid").agg(
        F.count_distinct(_coupon_uid()).alias("coupon_accounts"),
        F.count(F.when(_is(CLICK), 1)).alias("clicks"))
    return agg.where(F.col("coupon_accounts") >= MIN_ACCOUNTS)


def _duration_ms(text: str) -> int:
    num, unit = text.split()
    scale = {"second": 1000, "seconds": 1000, "minute": 60000, "minutes": 60000,
             "hour": 3600000, "hours": 3600000}[unit]
    return int(num) * scale
