"""Reference SQL (DuckDB dialect) stating what several jobs return.

Tests run each statement over the same Parquet tables, registered as views under
their table names, and compare the rows with the Spark job's. The statements are
written straight from the job definitions, independently of the Spark plans.
DuckDB must run with TimeZone set to UTC.
"""

# Logs with a JSON-object body, one per seq, with ts, log_date, log_hour and the
# fields read as text; topic is startup only for a type of exactly "startup".
LOGS_CTE = """
WITH raw AS (
  SELECT seq, any_value(received_at) AS received_at, any_value(value) AS value
  FROM app_logs GROUP BY seq
),
b AS (
  SELECT seq, received_at, value, epoch_us(received_at) // 1000 AS ts,
         strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS log_date,
         strftime(received_at AT TIME ZONE 'UTC', '%H') AS log_hour
  FROM raw
  WHERE CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' ELSE false END
),
f AS (
  SELECT seq, received_at, ts, log_date, log_hour,
         json_extract_string(value, '$.mid') AS mid, json_extract_string(value, '$.uid') AS uid,
         json_extract_string(value, '$.appid') AS appid, json_extract_string(value, '$.area') AS area,
         json_extract_string(value, '$.os') AS os, json_extract_string(value, '$.ch') AS ch,
         json_extract_string(value, '$.vs') AS vs, json_extract_string(value, '$.type') AS type,
         json_extract_string(value, '$.evid') AS evid, json_extract_string(value, '$.pgid') AS pgid,
         json_extract_string(value, '$.npgid') AS npgid,
         json_extract_string(value, '$.itemid') AS itemid,
         CASE WHEN coalesce(json_extract_string(value, '$.type') = 'startup', false)
              THEN 'startup' ELSE 'event' END AS topic
  FROM b
),
launches AS (SELECT * FROM f WHERE topic = 'startup' AND mid IS NOT NULL),
events AS (SELECT * FROM f WHERE topic = 'event' AND mid IS NOT NULL),
seen AS (
  SELECT substr(set_key, 5) AS log_date, mid FROM dau_seen WHERE starts_with(set_key, 'dau:')
),
active AS (SELECT log_date, mid FROM launches UNION SELECT log_date, mid FROM seen),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY log_date, mid ORDER BY ts, seq) AS rn FROM launches
  ) WHERE rn = 1
)
"""

STARTUP_PARSE = LOGS_CTE + """
SELECT seq, mid, uid, appid, area, os, ch, vs, type, ts FROM f WHERE topic = 'startup'
"""

EVENT_PARSE = LOGS_CTE + """
SELECT seq, mid, uid, appid, area, os, ch, type, evid, pgid, npgid, itemid, ts
FROM f WHERE topic = 'event'
"""

STARTUP_DATE_HOUR = LOGS_CTE + "SELECT seq, log_date, log_hour FROM f WHERE topic = 'startup'"

EVENT_DATE_TIME = LOGS_CTE + """
SELECT seq, log_date, log_hour, strftime(received_at AT TIME ZONE 'UTC', '%H:%M:%S') AS log_time
FROM f WHERE topic = 'event'
"""

LOG_ROUTE_BY_TYPE = LOGS_CTE + "SELECT seq, topic FROM f"

LOG_BODY_REJECTS = """
WITH raw AS (
  SELECT seq, any_value(received_at) AS received_at, any_value(value) AS value
  FROM app_logs GROUP BY seq
)
SELECT seq, received_at, reason FROM (
  SELECT seq, received_at,
         CASE WHEN value IS NULL THEN 'null'
              WHEN NOT json_valid(value) THEN 'not_json'
              WHEN json_type(value) <> 'OBJECT' THEN 'not_object'
              WHEN json_extract_string(value, '$.mid') IS NULL THEN 'no_mid' END AS reason
  FROM raw
) WHERE reason IS NOT NULL
"""

DAU_FIRST_LAUNCH = LOGS_CTE + """
SELECT seq, mid, uid, appid, area, os, ch, type, vs, log_date, log_hour, ts FROM firsts
"""

DAU_ANTI_JOIN_SEEN = LOGS_CTE + """
SELECT seq, mid, log_date FROM launches l
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.log_date = l.log_date AND s.mid = l.mid)
"""

DAU_STREAM = LOGS_CTE + """
SELECT mid, uid, appid, area, os, ch, type, vs, log_date, log_hour, ts FROM firsts l
WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.log_date = l.log_date AND s.mid = l.mid)
"""

DAU_SEEN_SET_UNION = LOGS_CTE + """
SELECT set_key, mid FROM dau_seen
UNION SELECT 'dau:' || log_date, mid FROM launches
"""

DAU_BY_DAY = LOGS_CTE + "SELECT log_date, count(DISTINCT mid) AS dau FROM active GROUP BY log_date"

DAU_TOTAL = LOGS_CTE + "SELECT count(DISTINCT mid) AS dau FROM active WHERE log_date = '2024-03-02'"

NEW_DEVICE_TOTAL = LOGS_CTE + """
SELECT count(*) AS new_mid FROM (SELECT mid, min(log_date) AS d FROM active GROUP BY mid)
WHERE d = '2024-03-02'
"""

NEW_DEVICES_BY_DAY = LOGS_CTE + """
, fa AS (SELECT mid, min(log_date) AS d FROM active GROUP BY mid)
SELECT a.log_date, (SELECT count(*) FROM fa WHERE fa.d = a.log_date) AS new_mid
FROM (SELECT DISTINCT log_date FROM active) a
"""

DAU_BY_HOUR = LOGS_CTE + """
SELECT log_date, log_hour, count(*) AS first_launches FROM firsts GROUP BY log_date, log_hour
"""

DAU_BY_DIMENSION = LOGS_CTE + """
SELECT log_date, area, os, ch, vs, count(*) AS devices FROM firsts
GROUP BY log_date, area, os, ch, vs
"""

DEVICE_NEXT_DAY_RETENTION = LOGS_CTE + """
, fa AS (SELECT mid, min(log_date) AS d FROM active GROUP BY mid)
SELECT d AS log_date, count(*) AS new_mid,
       count(*) FILTER (WHERE EXISTS (
         SELECT 1 FROM active a WHERE a.mid = fa.mid
           AND a.log_date = strftime(CAST(fa.d AS DATE) + INTERVAL 1 DAY, '%Y-%m-%d'))) AS returned,
       returned / count(*) AS rate
FROM fa GROUP BY d
"""

DEVICE_ACTIVITY_SUMMARY = LOGS_CTE + """
SELECT mid, min(received_at) AS first_seen, max(received_at) AS last_seen,
       count(DISTINCT log_date) AS active_days,
       count(*) FILTER (WHERE topic = 'startup') AS launches,
       count(*) FILTER (WHERE topic = 'event') AS events,
       count(DISTINCT uid) AS accounts
FROM f WHERE mid IS NOT NULL GROUP BY mid
"""

DEVICE_DAILY_ACCOUNTS = LOGS_CTE + """
SELECT log_date, mid, count(DISTINCT uid) AS accounts, count(*) AS logs,
       count(*) FILTER (WHERE uid IS NULL) AS guest_logs
FROM f WHERE mid IS NOT NULL GROUP BY log_date, mid
"""

ACCOUNT_DEVICE_FANOUT = LOGS_CTE + """
SELECT uid, count(DISTINCT mid) AS devices, count(*) AS logs, min(received_at) AS first_seen
FROM f WHERE mid IS NOT NULL AND uid IS NOT NULL GROUP BY uid
"""

EVENT_COUNTS_BY_DAY = LOGS_CTE + """
SELECT log_date, evid, count(*) AS events, count(DISTINCT mid) AS devices
FROM events GROUP BY log_date, evid
"""

PAGE_TRANSITION_COUNTS = LOGS_CTE + """
SELECT pgid, npgid, count(*) AS transitions, count(DISTINCT mid) AS devices
FROM events GROUP BY pgid, npgid
"""

TOP_COUPON_ITEMS = LOGS_CTE + """
SELECT log_date, rank, itemid, coupons FROM (
  SELECT log_date, itemid, coupons,
         row_number() OVER (PARTITION BY log_date ORDER BY coupons DESC, itemid) AS rank
  FROM (SELECT log_date, itemid, count(*) AS coupons FROM events
        WHERE evid = 'coupon' AND itemid IS NOT NULL GROUP BY log_date, itemid)
) WHERE rank <= 10
"""

COUPON_BURST_DEVICES = LOGS_CTE + """
SELECT log_date, mid, coupon_accounts, clicks FROM (
  SELECT log_date, mid, count(DISTINCT uid) FILTER (WHERE evid = 'coupon') AS coupon_accounts,
         count(*) FILTER (WHERE evid = 'clickItem') AS clicks
  FROM events GROUP BY log_date, mid
) WHERE coupon_accounts >= 3
"""

DEVICE_SESSIONS = LOGS_CTE + """
, d AS (SELECT * FROM f WHERE mid IS NOT NULL),
g AS (
  SELECT *, CASE WHEN lag(received_at) OVER w IS NULL
                   OR epoch_us(received_at) - epoch_us(lag(received_at) OVER w) > 1800000000
                 THEN 1 ELSE 0 END AS is_new
  FROM d WINDOW w AS (PARTITION BY mid ORDER BY received_at, seq)
),
s AS (SELECT *, sum(is_new) OVER (PARTITION BY mid ORDER BY received_at, seq) AS session FROM g)
SELECT mid, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS logs,
       count(*) FILTER (WHERE topic = 'startup') AS launches, count(DISTINCT uid) AS accounts
FROM s GROUP BY mid, session
"""

LOG_RATE_STREAM = LOGS_CTE + """
SELECT time_bucket(INTERVAL 1 MINUTE, received_at AT TIME ZONE 'UTC') AS window_start, topic,
       count(*) AS logs
FROM f GROUP BY 1, 2
"""

REPLAY_REPORT = """
SELECT 'app_logs' AS source, count(*) AS total_rows, count(DISTINCT seq) AS distinct_seq,
       count(*) - count(DISTINCT seq) AS extra_rows FROM app_logs
UNION ALL
SELECT 'db_changes', count(*), count(DISTINCT seq), count(*) - count(DISTINCT seq) FROM db_changes
"""

LATE_ARRIVAL_REPORT = """
WITH raw AS (SELECT seq, any_value(received_at) AS received_at FROM app_logs GROUP BY seq),
l AS (
  SELECT received_at,
         greatest(coalesce(epoch_us(max(received_at) OVER (
           ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(received_at),
           0), 0) AS lag_us
  FROM raw
)
SELECT strftime(received_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS log_date, count(*) AS rows,
       count(*) FILTER (WHERE lag_us > 10000000) AS late_10s,
       count(*) FILTER (WHERE lag_us > 600000000) AS late_10min,
       count(*) FILTER (WHERE lag_us > 3600000000) AS late_1h
FROM l GROUP BY 1
"""

# Alerting windows: 5-minute windows sliding by 5 s, 3+ distinct coupon accounts, no click.
ALERT_WINDOWS_CTE = LOGS_CTE + """
, ew AS (
  SELECT e.*, (e.ts // 5000 - k) * 5000 AS wstart
  FROM events e, range(0, 60) AS r(k)
  WHERE epoch_us(e.received_at) < ((e.ts // 5000 - k) * 5000 + 300000) * 1000
),
wins AS (
  SELECT mid, wstart + 300000 AS window_end,
         count(DISTINCT uid) FILTER (WHERE evid = 'coupon') AS n_uids,
         count(*) FILTER (WHERE evid = 'clickItem') AS clicks, count(*) AS n_events
  FROM ew GROUP BY mid, wstart
),
alerting AS (SELECT mid, window_end, n_uids FROM wins WHERE n_uids >= 3 AND clicks = 0),
stored AS (
  SELECT mid || '_' || CAST(window_end // 60000 AS VARCHAR) AS alert_id, mid, max(window_end) AS ts
  FROM alerting GROUP BY 1, 2
)
"""

ALERT_SLIDING_WINDOW = ALERT_WINDOWS_CTE + """
SELECT mid, make_timestamp((window_end - 300000) * 1000) AS window_start,
       make_timestamp(window_end * 1000) AS window_end, n_events FROM wins
"""

ALERT_RULE_FILTER = ALERT_WINDOWS_CTE + "SELECT mid, window_end, n_uids FROM alerting"

ALERT_MINUTE_KEY = ALERT_WINDOWS_CTE + """
SELECT mid, window_end, mid || '_' || CAST(window_end // 60000 AS VARCHAR) AS alert_id FROM alerting
"""

ALERT_ONCE_PER_MINUTE = ALERT_WINDOWS_CTE + "SELECT alert_id, mid, ts FROM stored"

ALERTS_BY_DAY = ALERT_WINDOWS_CTE + """
SELECT strftime(make_timestamp(ts * 1000), '%Y-%m-%d') AS alert_date, count(*) AS alerts,
       count(DISTINCT mid) AS devices FROM stored GROUP BY 1
"""

ALERT_DEVICE_RANKING = ALERT_WINDOWS_CTE + """
SELECT rank, mid, alerts FROM (
  SELECT mid, count(*) AS alerts, row_number() OVER (ORDER BY count(*) DESC, mid) AS rank
  FROM stored GROUP BY mid
) WHERE rank <= 20
"""

ALERT_REVIEW_AGREEMENT = ALERT_WINDOWS_CTE + """
, v AS (
  SELECT mid, arg_max(lower(trim(verdict)), (reviewed_at, review_id)) AS verdict
  FROM device_reviews WHERE lower(trim(verdict)) IN ('fraud', 'ok') GROUP BY mid
)
SELECT verdict, count(*) AS devices,
       count(*) FILTER (WHERE mid IN (SELECT mid FROM stored)) AS alerted
FROM v GROUP BY verdict
"""

# Change feed: entries one per seq; kept = shop row data; order records as text fields.
CHANGES_CTE = """
WITH ent AS (
  SELECT seq, any_value(database_name) AS database_name, any_value(table_name) AS table_name,
         any_value(entry_type) AS entry_type, any_value(event_type) AS event_type,
         any_value(executed_at) AS executed_at, any_value(rows) AS rows
  FROM db_changes GROUP BY seq
),
kept AS (
  SELECT * FROM ent
  WHERE entry_type = 'ROWDATA' AND regexp_full_match(database_name || '.' || table_name, 'mall.*')
),
routed AS (
  SELECT *, CASE table_name WHEN 'order_info' THEN 'order' WHEN 'user_info' THEN 'user' END AS topic
  FROM kept WHERE event_type = 'INSERT' AND table_name IN ('order_info', 'user_info')
),
rrows AS (
  SELECT seq, topic, executed_at, i - 1 AS row_index, rows[i]."after" AS after
  FROM routed, range(1, len(rows) + 1) AS r(i)
),
pairs AS (
  SELECT seq, row_index, topic, executed_at, j AS pos, after[j].name AS name, after[j].value AS value
  FROM rrows, range(1, len(after) + 1) AS r(j)
),
lastpairs AS (
  SELECT seq, row_index, name, arg_max(value, pos) AS value FROM pairs
  WHERE name IS NOT NULL GROUP BY seq, row_index, name
),
rec AS (
  SELECT r.seq, r.row_index, r.topic, r.executed_at,
         max(value) FILTER (WHERE name = 'id') AS id,
         max(value) FILTER (WHERE name = 'province_id') AS province_id,
         max(value) FILTER (WHERE name = 'consignee_tel') AS consignee_tel,
         max(value) FILTER (WHERE name = 'order_status') AS order_status,
         max(value) FILTER (WHERE name = 'payment_way') AS payment_way,
         max(value) FILTER (WHERE name = 'user_id') AS user_id,
         max(value) FILTER (WHERE name = 'total_amount') AS total_amount,
         max(value) FILTER (WHERE name = 'create_time') AS create_time,
         max(value) FILTER (WHERE name = 'parent_order_id') AS parent_order_id
  FROM rrows r LEFT JOIN lastpairs p USING (seq, row_index)
  GROUP BY r.seq, r.row_index, r.topic, r.executed_at
),
orec AS (SELECT * FROM rec WHERE topic = 'order'),
chk AS (
  SELECT *,
    CASE WHEN id IS NULL THEN 'no_id'
         WHEN total_amount IS NULL OR NOT regexp_full_match(trim(total_amount, ' '), '-?[0-9]+(\\.[0-9]+)?')
           THEN 'bad_amount'
         WHEN create_time IS NULL OR strpos(create_time, ' ') = 0 THEN 'bad_create_time' END AS reason,
    split_part(create_time, ' ', 1) AS create_date,
    split_part(substr(create_time, strpos(create_time, ' ') + 1), ':', 1) AS create_hour
  FROM orec
),
valid AS (
  SELECT *, CAST(trim(total_amount, ' ') AS DECIMAL(38, 9)) AS amount FROM chk WHERE reason IS NULL
),
otable AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY seq DESC, row_index DESC) AS rn FROM valid
  ) WHERE rn = 1
)
"""

CHANGE_ROWDATA_FILTER = CHANGES_CTE + """
SELECT seq, database_name, table_name, event_type, len(rows) AS n_rows FROM kept
"""

CHANGE_ROUTE_INSERTS = CHANGES_CTE + "SELECT seq, table_name, topic FROM routed"

CHANGE_EXPLODE_ROWS = CHANGES_CTE + """
SELECT seq, i - 1 AS row_index, table_name, event_type, len(rows[i]."before") AS n_before,
       len(rows[i]."after") AS n_after
FROM ent, range(1, len(rows) + 1) AS r(i)
"""

ORDER_PARSE = CHANGES_CTE + """
SELECT seq, row_index, id, user_id, province_id, order_status, payment_way, consignee_tel,
       CAST(amount AS DOUBLE) AS total_amount, create_time, create_date, create_hour FROM valid
"""

ORDER_REJECTS = CHANGES_CTE + "SELECT seq, row_index, id, reason FROM chk WHERE reason IS NOT NULL"

ORDER_DATE_HOUR = CHANGES_CTE + """
SELECT seq, row_index, create_date, create_hour FROM chk WHERE strpos(create_time, ' ') > 0
"""

ORDER_MASK_PHONE = CHANGES_CTE + """
SELECT seq, row_index,
       CASE WHEN length(consignee_tel) >= 10 THEN substr(consignee_tel, 1, 3) || '****'
            || substr(consignee_tel, 8, 3) || right(consignee_tel, 1) END AS masked_tel
FROM orec
"""

ORDER_AMOUNT_TOTAL = CHANGES_CTE + """
SELECT CAST(sum(amount) AS DOUBLE) AS amount FROM otable WHERE create_date = '2024-03-02'
"""

ORDER_AMOUNT_BY_HOUR = CHANGES_CTE + """
SELECT create_hour, CAST(sum(amount) AS DOUBLE) AS amount FROM otable
WHERE create_date = '2024-03-02' GROUP BY create_hour
"""

HOURLY_REVENUE_ALL_DAYS = CHANGES_CTE + """
SELECT create_date, create_hour, count(*) AS orders, CAST(sum(amount) AS DOUBLE) AS amount
FROM otable GROUP BY create_date, create_hour
"""

ORDER_AMOUNT_BY_PROVINCE = CHANGES_CTE + """
SELECT create_date, province_id, count(*) AS orders, CAST(sum(amount) AS DOUBLE) AS amount
FROM otable GROUP BY create_date, province_id
"""

ORDER_PAYMENT_MIX = CHANGES_CTE + """
SELECT create_date, payment_way, count(*) AS orders, CAST(sum(amount) AS DOUBLE) AS amount
FROM otable GROUP BY create_date, payment_way
"""

TOP_BUYERS_BY_AMOUNT = CHANGES_CTE + """
SELECT rank, user_id, orders, CAST(total AS DOUBLE) AS amount FROM (
  SELECT user_id, count(*) AS orders, sum(amount) AS total,
         row_number() OVER (ORDER BY sum(amount) DESC, user_id) AS rank
  FROM otable WHERE user_id IS NOT NULL GROUP BY user_id
) WHERE rank <= 10
"""

ORDERS_FOR_DATE = CHANGES_CTE + """
SELECT id, user_id, order_status, CAST(amount AS DOUBLE) AS total_amount,
       CASE WHEN length(consignee_tel) >= 10 THEN substr(consignee_tel, 1, 3) || '****'
            || substr(consignee_tel, 8, 3) || right(consignee_tel, 1) END AS consignee_tel,
       create_hour
FROM otable WHERE create_date = '2024-03-02'
"""

USER_REGISTRATIONS_BY_DAY = CHANGES_CTE + """
SELECT strftime(executed_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS reg_date, count(*) AS records,
       count(DISTINCT id) AS accounts
FROM rec WHERE topic = 'user' GROUP BY 1
"""

DATE_PREVIOUS_DAY = """
WITH r AS (SELECT DISTINCT request_id, req_date FROM dashboard_requests)
SELECT request_id, req_date, strftime(CAST(req_date AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d')
       AS previous_date
FROM r WHERE regexp_full_match(req_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(req_date, '%Y-%m-%d') IS NOT NULL
"""

# The logs of LOGS_CTE beside the change feed of CHANGES_CTE, with when each order was placed.
LOGS_AND_CHANGES_CTE = LOGS_CTE + "," + CHANGES_CTE.strip().removeprefix("WITH") + """
, placed AS (SELECT o.*, e.executed_at AS placed_at FROM otable o JOIN ent e USING (seq))
"""

RELATED_ITEMS = LOGS_CTE + """
, d AS (SELECT * FROM f WHERE mid IS NOT NULL),
g AS (
  SELECT *, CASE WHEN epoch_us(received_at) - epoch_us(lag(received_at) OVER w) <= 1800000000 THEN 0 ELSE 1 END AS is_new
  FROM d WINDOW w AS (PARTITION BY mid ORDER BY received_at, seq)
),
s AS (SELECT *, sum(is_new) OVER (PARTITION BY mid ORDER BY received_at, seq) AS session FROM g),
i AS (SELECT DISTINCT mid, session, itemid FROM s WHERE topic = 'event' AND itemid IS NOT NULL),
p AS (
  SELECT a.itemid, b.itemid AS related_itemid, count(*) AS sessions
  FROM i a JOIN i b ON a.mid = b.mid AND a.session = b.session AND a.itemid <> b.itemid GROUP BY ALL
)
SELECT itemid, row_number() OVER w AS rank, related_itemid, sessions FROM p
WINDOW w AS (PARTITION BY itemid ORDER BY sessions DESC, related_itemid) QUALIFY rank <= 10
"""

ORDER_LAUNCH_CREDIT = LOGS_AND_CHANGES_CTE + """
, l AS (SELECT * FROM f WHERE topic = 'startup'),
c AS (
  SELECT p.id, arg_max(l, (l.received_at, l.seq)) AS l
  FROM placed p JOIN l ON l.uid = p.user_id AND l.received_at <= p.placed_at GROUP BY p.id
)
SELECT p.id, p.create_date, CAST(p.amount AS DOUBLE) AS total_amount, c.l.seq AS launch_seq, c.l.ch, c.l.area, c.l.os, c.l.vs
FROM placed p LEFT JOIN c USING (id)
"""

PURCHASE_FUNNEL_DAILY = LOGS_AND_CHANGES_CTE + """
, t AS (
  SELECT uid, log_date, received_at AS done_at, CASE WHEN topic = 'startup' THEN 1 WHEN evid = 'clickItem' THEN 2 ELSE 3 END AS step
  FROM f WHERE uid IS NOT NULL AND (topic = 'startup' OR evid IN ('clickItem', 'addCart'))
),
s1 AS (SELECT uid, log_date, min(done_at) AS done_at FROM t WHERE step = 1 GROUP BY ALL),
s2 AS (SELECT uid, log_date, min(t.done_at) AS done_at FROM t JOIN s1 USING (uid, log_date) WHERE step = 2 AND t.done_at >= s1.done_at GROUP BY ALL),
s3 AS (SELECT uid, log_date, min(t.done_at) AS done_at FROM t JOIN s2 USING (uid, log_date) WHERE step = 3 AND t.done_at >= s2.done_at GROUP BY ALL),
s4 AS (
  SELECT s3.uid, s3.log_date, p.id, p.placed_at FROM s3 JOIN placed p ON p.user_id = s3.uid AND p.placed_at >= s3.done_at
  AND strftime(p.placed_at AT TIME ZONE 'UTC', '%Y-%m-%d') = s3.log_date
),
payrows AS (
  SELECT executed_at, unnest(rows)."after" AS after FROM kept WHERE table_name = 'payment_info' AND event_type = 'INSERT'
),
pay AS (SELECT executed_at AS done_at, list_filter(after, lambda x: x.name = 'order_id')[-1].value AS id FROM payrows),
s5 AS (
  SELECT DISTINCT s4.uid, s4.log_date FROM s4 JOIN pay ON pay.id = s4.id AND pay.done_at >= s4.placed_at
  AND strftime(pay.done_at AT TIME ZONE 'UTC', '%Y-%m-%d') = s4.log_date
)
SELECT d.log_date, count(*) AS launched, (SELECT count(*) FROM s2 WHERE s2.log_date = d.log_date) AS clicked,
       (SELECT count(*) FROM s3 WHERE s3.log_date = d.log_date) AS carted,
       (SELECT count(DISTINCT uid) FROM s4 WHERE s4.log_date = d.log_date) AS ordered,
       (SELECT count(*) FROM s5 WHERE s5.log_date = d.log_date) AS paid
FROM s1 d GROUP BY d.log_date
"""

PENDING_REVIEW_EVIDENCE = LOGS_AND_CHANGES_CTE + """
, v AS (
  SELECT mid, arg_max(lower(trim(verdict)), (reviewed_at, review_id)) AS verdict
  FROM device_reviews WHERE lower(trim(verdict)) IN ('fraud', 'ok') GROUP BY mid
),
w AS (SELECT DISTINCT write_id, doc_id, mid, ts FROM alert_batches),
docs AS (SELECT mid, ts FROM w WHERE doc_id IS NULL OR write_id = (SELECT max(write_id) FROM w x WHERE x.doc_id = w.doc_id)),
acc AS (SELECT DISTINCT mid, uid FROM f WHERE mid IS NOT NULL AND uid IS NOT NULL),
o AS (SELECT acc.mid, count(*) AS orders, sum(amount) AS amount FROM acc JOIN otable ON user_id = uid GROUP BY acc.mid)
SELECT r.review_id, r.mid, r.reviewed_at, v.verdict AS last_verdict,
       (SELECT count(*) FROM docs WHERE docs.mid = r.mid) AS alerts, (SELECT max(ts) FROM docs WHERE docs.mid = r.mid) AS last_alert_ts,
       (SELECT count(*) FROM acc WHERE acc.mid = r.mid) AS accounts, coalesce(o.orders, 0) AS orders, CAST(o.amount AS DOUBLE) AS amount
FROM device_reviews r LEFT JOIN v ON v.mid = r.mid LEFT JOIN o ON o.mid = r.mid WHERE r.verdict IS NULL
"""

ORDER_TABLE_AUDIT = CHANGES_CTE + """
, ch AS (
  SELECT seq, i AS pos, event_type, CASE WHEN event_type = 'DELETE' THEN rows[i]."before" ELSE rows[i]."after" END AS image
  FROM kept, range(1, len(rows) + 1) AS r(i) WHERE table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
),
named AS (
  SELECT seq, pos, event_type, list_filter(image, lambda x: x.name = 'id')[-1].value AS id,
         list_filter(image, lambda x: x.name = 'total_amount')[-1].value AS amount FROM ch
),
state AS (
  SELECT id, amount AS database_amount FROM named WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1 AND event_type <> 'DELETE'
)
SELECT id, CASE WHEN s.id IS NULL THEN 'deleted'
                WHEN o.id IS NULL THEN CASE WHEN id IN (SELECT id FROM chk WHERE reason IS NOT NULL AND id IS NOT NULL)
                                            THEN 'rejected' ELSE 'never_inserted' END
                ELSE 'amount' END AS finding,
       o.create_date, CAST(o.amount AS DOUBLE) AS table_amount, s.database_amount
FROM otable o FULL JOIN state s USING (id)
WHERE o.id IS NULL OR s.id IS NULL OR NOT coalesce(regexp_full_match(trim(s.database_amount, ' '), '-?[0-9]+(\\.[0-9]+)?')
      AND TRY_CAST(trim(s.database_amount, ' ') AS DECIMAL(38, 9)) = o.amount, false)
"""

# Every change of an order, with the image that counts: the last one before a delete, else the one after.
ORDER_CHANGES_CTE = CHANGES_CTE + """
, steps AS (
  SELECT seq, i AS pos, event_type, executed_at, event_type = 'DELETE' AS gone, rows[i]."before" AS before, rows[i]."after" AS after,
         list_filter(CASE WHEN gone THEN before ELSE after END, lambda x: x.name = 'id')[-1].value AS id,
         CASE WHEN NOT gone THEN list_filter(after, lambda x: x.name = 'order_status')[-1].value END AS order_status
  FROM kept, range(1, len(rows) + 1) AS r(i) WHERE table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')
)
"""

ORDER_CURRENT_STATE = ORDER_CHANGES_CTE + """
SELECT id, order_status, list_filter(after, lambda x: x.name = 'total_amount')[-1].value AS total_amount,
       list_filter(after, lambda x: x.name = 'operate_time')[-1].value AS operate_time,
       list_filter(after, lambda x: x.name = 'tracking_no')[-1].value AS tracking_no, seq AS last_seq
FROM steps WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC, pos DESC) = 1 AND NOT gone
"""

ORDER_STATUS_TRANSITIONS = ORDER_CHANGES_CTE + """
SELECT strftime(executed_at AT TIME ZONE 'UTC', '%Y-%m-%d') AS change_date,
       list_filter(before, lambda x: x.name = 'order_status')[-1].value AS from_status, order_status AS to_status, count(*) AS changes
FROM steps
WHERE event_type = 'UPDATE' AND len(list_filter(before, lambda x: x.name = 'order_status')) > 0
  AND len(list_filter(after, lambda x: x.name = 'order_status')) > 0
  AND list_filter(before, lambda x: x.name = 'order_status')[-1].value IS DISTINCT FROM order_status
GROUP BY ALL
"""

ORDER_STATUS_HISTORY = ORDER_CHANGES_CTE + """
, marked AS (
  SELECT *, coalesce(lag(gone) OVER w, true) AS was_gone, lag(order_status) OVER w AS old_status
  FROM steps WHERE id IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY seq, pos)
),
turns AS (
  SELECT *, lead(executed_at) OVER (PARTITION BY id ORDER BY seq, pos) AS valid_to
  FROM marked WHERE gone <> was_gone OR order_status IS DISTINCT FROM old_status
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY seq, pos) AS version, order_status, executed_at AS valid_from, valid_to
FROM turns WHERE NOT gone
"""

# Devices, new devices and orders of every day, and the valid dashboard requests.
DAYS_CTE = LOGS_AND_CHANGES_CTE + """
, a AS (SELECT log_date AS day, count(DISTINCT mid) AS dau FROM active GROUP BY 1),
n AS (SELECT day, count(*) AS new_mid FROM (SELECT mid, min(log_date) AS day FROM active GROUP BY mid) GROUP BY 1),
o AS (
  SELECT create_date AS day, count(*) AS orders, CAST(sum(amount) AS DOUBLE) AS amount, count(DISTINCT user_id) AS buyers
  FROM otable GROUP BY 1
),
asked AS (
  SELECT DISTINCT * FROM dashboard_requests
  WHERE regexp_full_match(req_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(req_date, '%Y-%m-%d') IS NOT NULL
),
hours AS (
  SELECT create_date AS day, map(list(create_hour), list(amount)) AS amounts
  FROM (SELECT create_date, create_hour, CAST(sum(amount) AS DOUBLE) AS amount FROM otable GROUP BY ALL) GROUP BY 1
)
"""

DAILY_DASHBOARD_BACKFILL = DAYS_CTE + """
SELECT day, coalesce(dau, 0) AS dau, coalesce(new_mid, 0) AS new_mid, coalesce(orders, 0) AS orders, amount AS order_amount
FROM a FULL JOIN o USING (day) LEFT JOIN n USING (day)
"""

DAU_VS_ORDERS_DAILY = DAYS_CTE + """
SELECT day, dau, coalesce(orders, 0) AS orders, amount, coalesce(buyers, 0) AS buyers, coalesce(buyers, 0) / dau AS buyers_per_dau
FROM a LEFT JOIN o USING (day)
"""

DASHBOARD_TOTALS = DAYS_CTE + """
SELECT request_id, 1 AS position, 'dau' AS id, '新增日活' AS name, CAST(coalesce(dau, 0) AS DOUBLE) AS value
FROM asked LEFT JOIN a ON day = req_date
UNION ALL
SELECT request_id, 2, 'new_mid', '新增设备', coalesce(new_mid, 0) FROM asked LEFT JOIN n ON day = req_date
UNION ALL
SELECT request_id, 3, 'order_amount', '新增交易额', amount FROM asked LEFT JOIN o ON day = req_date
"""

DASHBOARD_HOUR_COMPARE = DAYS_CTE + """
SELECT request_id,
       CASE WHEN metric_id = 'order_amount' THEN coalesce(t.amounts, CAST(MAP {} AS MAP(VARCHAR, DOUBLE))) END AS today,
       CASE WHEN metric_id = 'order_amount' THEN coalesce(y.amounts, CAST(MAP {} AS MAP(VARCHAR, DOUBLE))) END AS yesterday
FROM asked LEFT JOIN hours t ON t.day = req_date
LEFT JOIN hours y ON y.day = strftime(CAST(req_date AS DATE) - INTERVAL 1 DAY, '%Y-%m-%d')
"""

HOUR_AMOUNT_MAP = DAYS_CTE + "SELECT day AS create_date, amounts FROM hours"

# What each device did in every sliding window.
EVIDENCE_CTE = ALERT_WINDOWS_CTE + """
, evidence AS (
  SELECT mid, wstart + 300000 AS window_end,
         coalesce(list_sort(list(DISTINCT uid) FILTER (WHERE evid = 'coupon' AND uid IS NOT NULL)), []) AS uids,
         coalesce(list_sort(list(DISTINCT itemid) FILTER (WHERE evid = 'coupon' AND itemid IS NOT NULL)), []) AS item_ids,
         coalesce(list(evid ORDER BY received_at, seq) FILTER (WHERE evid IS NOT NULL), []) AS events,
         coalesce(bool_or(evid = 'clickItem'), false) AS has_click
  FROM ew GROUP BY mid, wstart
)
"""

ALERT_DEVICE_EVIDENCE = EVIDENCE_CTE + "SELECT * FROM evidence"

COUPON_ALERTS = EVIDENCE_CTE + """
SELECT alert_id, s.mid, uids, item_ids, events, ts FROM stored s JOIN evidence e ON e.mid = s.mid AND e.window_end = s.ts
"""

ALERT_INDEX_COMPACTION = """
SELECT write_id, doc_id, mid, uids, item_ids, events, ts FROM (SELECT DISTINCT * FROM alert_batches)
QUALIFY doc_id IS NULL OR row_number() OVER (PARTITION BY doc_id ORDER BY write_id DESC) = 1
"""

ALERTED_ACCOUNT_ORDERS = ALERT_WINDOWS_CTE + "," + CHANGES_CTE.strip().removeprefix("WITH") + """
, named AS (
  SELECT DISTINCT s.alert_id, s.mid, e.uid FROM stored s JOIN ew e ON e.mid = s.mid AND e.wstart + 300000 = s.ts
  WHERE e.evid = 'coupon' AND e.uid IS NOT NULL
),
bought AS (SELECT user_id AS uid, count(*) AS orders, CAST(sum(amount) AS DOUBLE) AS amount FROM otable GROUP BY 1)
SELECT uid, count(*) AS alerts, count(DISTINCT mid) AS devices, coalesce(any_value(orders), 0) AS orders, any_value(amount) AS amount
FROM named LEFT JOIN bought USING (uid) GROUP BY uid
"""

ORDER_ROOT_RESOLUTION = "WITH RECURSIVE" + CHANGES_CTE.strip().removeprefix("WITH") + """
, link AS (SELECT o.id, p.id AS parent FROM otable o LEFT JOIN otable p ON p.id = o.parent_order_id),
chain AS (
  SELECT id, id AS reached FROM link
  UNION SELECT c.id, l.parent FROM chain c JOIN link l ON l.id = c.reached WHERE l.parent IS NOT NULL
)
SELECT c.id, max(reached) FILTER (WHERE parent IS NULL) AS root_id,
       CASE WHEN count(*) FILTER (WHERE parent IS NULL) > 0 THEN count(*) - 1 END AS depth
FROM chain c JOIN link l ON l.id = c.reached GROUP BY c.id
"""
