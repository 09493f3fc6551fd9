"""Expected-result SQL (DuckDB dialect) for the jobs whose result plain SQL
can state.  Each constant is named for what it computes; tests compare the Spark
jobs with it over the same tables, registered as views under their names
(impression_log, click_log, creative_feed, model_weights).
"""

from __future__ import annotations

from clickwright.config import FEATURES

_FIELD_VALUES = " UNION ALL ".join(
    f"SELECT row_key, maindsrowid, click, adrequestid, createdtime, log_date, adid, day, hr, {i} AS field_pos, "
    f"'{f}' AS field, coalesce(\"{f}\", 'null') AS value FROM examples"
    for i, f in enumerate(FEATURES))

# Offset text read leniently as whole minutes.
_TZO_MINUTES = "TRY_CAST(trunc(TRY_CAST(trim(tzo) AS DOUBLE)) AS INTEGER)"

# The labelled example table: allow-listed ads, all three payloads present,
# labelled by an exact click id match.
EXAMPLES_CTE = f"""
clicked AS (SELECT DISTINCT adrequestid FROM click_log WHERE adrequestid IS NOT NULL),
src AS (
  SELECT i.*, CAST(c.adrequestid IS NOT NULL AS INTEGER) AS click,
    {_TZO_MINUTES} AS off,
    CASE WHEN json_valid(i.dsData) THEN i.dsData END AS dsd,
    CASE WHEN json_valid(i.dsMetaData_v2) THEN i.dsMetaData_v2 END AS dsm,
    CASE WHEN json_valid(i.exconfig) THEN i.exconfig END AS exc
  FROM impression_log i LEFT JOIN clicked c ON i.adrequestid = c.adrequestid
  WHERE i.adid IN (7529, 7530) AND i.exconfig IS NOT NULL AND i.dsData IS NOT NULL
    AND i.dsMetaData_v2 IS NOT NULL),
timed AS (
  SELECT *,
    CASE WHEN off IS NOT NULL THEN
      make_timestamp(CAST(floor((createdtime - off * 60000) / 1000.0) AS BIGINT) * 1000000) END AS lt,
    CASE json_type(dsd) WHEN 'ARRAY' THEN json_extract(dsd, '$[0]')
                        WHEN 'OBJECT' THEN json_extract(dsd, '$') END AS first_row
  FROM src),
examples AS (
  SELECT json_extract_string(dsm, '$.ZIP.mainDSrowID') AS maindsrowid,
    coalesce(modelType, 'null') AS modeltype,
    json_extract_string(dsm, '$.ZIP.rowID') AS rowid,
    CAST(campaignid AS VARCHAR) AS camp, CAST(adid AS VARCHAR) AS adid,
    devicename AS dev, json_extract_string(exc, '$.pdata.LI_NAME') AS li,
    CASE WHEN referer IS NULL OR referer = '' THEN 'null' ELSE referer END AS ref,
    browser AS br, os, coalesce(zipcode, 'null') AS zip, coalesce(city, 'null') AS city,
    coalesce(region, 'null') AS reg, CAST(createdtime AS VARCHAR) AS createdtime,
    CAST(advertiserid AS VARCHAR) AS adv, CAST(adformatId AS VARCHAR) AS adf,
    contentHash AS content, CAST(zoneid AS VARCHAR) AS zid, adrequestid,
    json_extract_string(first_row, '$.html') AS html,
    json_extract_string(first_row, '$.adSize') AS adSize,
    json_extract_string(first_row, '$.dayofweek') AS dayofweek,
    json_extract_string(first_row, '$.heading') AS heading,
    json_extract_string(first_row, '$.url') AS url,
    CAST(coalesce(hour(lt), 21) AS VARCHAR) AS hr,
    CAST(coalesce(minute(lt), 47) AS VARCHAR) AS minute,
    CAST(coalesce(dayofweek(lt) + 1, 4) AS VARCHAR) AS day,
    click, log_date,
    row_number() OVER () AS row_key,
    off IS NULL AS unreadable_time
  FROM timed)"""

LABELLED_EXAMPLES = f"""WITH {EXAMPLES_CTE}
SELECT maindsrowid, modeltype, rowid, camp, adid, dev, li, ref, br, os, zip, city, reg,
  createdtime, adv, adf, content, zid, adrequestid, html, adSize, dayofweek, heading, url,
  hr, minute, day, click FROM examples"""

IMPRESSIONS_FOR_LOG_DAY = "SELECT * FROM impression_log WHERE log_date = DATE '2026-03-04'"

ALLOWLISTED_IMPRESSIONS = """SELECT adrequestid, adid, createdtime, log_date, log_hour
FROM impression_log WHERE adid IN (7529, 7530)"""

COMPLETE_PAYLOAD_IMPRESSIONS = """SELECT adrequestid, adid, log_hour FROM impression_log
WHERE exconfig IS NOT NULL AND dsData IS NOT NULL AND dsMetaData_v2 IS NOT NULL"""

LABEL_IMPRESSIONS = """WITH c AS (SELECT adrequestid, count(*) AS n FROM click_log
  WHERE adrequestid IS NOT NULL GROUP BY adrequestid)
SELECT i.adrequestid, i.createdtime, CAST(c.n IS NOT NULL AS INTEGER) AS click,
  CAST(coalesce(c.n, 0) AS BIGINT) AS n_clicks
FROM impression_log i LEFT JOIN c ON i.adrequestid = c.adrequestid"""

LABEL_IMPRESSIONS_FANOUT = """SELECT i.adrequestid, i.createdtime, c.createdtime AS click_time,
  CAST(c.adrequestid IS NOT NULL AS INTEGER) AS click
FROM impression_log i LEFT JOIN click_log c ON i.adrequestid = c.adrequestid"""

PARSE_TZ_OFFSET = f"""SELECT adrequestid, tzo AS tzo_raw, {_TZO_MINUTES} AS tzo_minutes
FROM impression_log"""

USER_LOCAL_TIME_PARTS = f"""WITH o AS (SELECT adrequestid, createdtime, {_TZO_MINUTES} AS off FROM impression_log),
l AS (SELECT adrequestid, createdtime - CAST(off AS BIGINT) * 60000 AS local_ms FROM o),
t AS (SELECT *, make_timestamp(CAST(floor(local_ms / 1000.0) AS BIGINT) * 1000000) AS lt FROM l)
SELECT adrequestid, local_ms, strftime(lt, '%Y-%m-%d %H:%M:%S') || '.000' AS local_time,
  CAST(hour(lt) AS INTEGER) AS hr, CAST(minute(lt) AS INTEGER) AS minute,
  CAST(dayofweek(lt) + 1 AS INTEGER) AS day,
  CAST(hour(lt) * 60 + minute(lt) AS INTEGER) AS minute_of_day,
  CAST(coalesce(hour(lt), 21) AS INTEGER) AS filled_hr,
  CAST(coalesce(minute(lt), 47) AS INTEGER) AS filled_minute,
  CAST(coalesce(dayofweek(lt) + 1, 4) AS INTEGER) AS filled_day
FROM t"""

_PDATA = ("EXCHANGE_ID", "PUBLISHER_ID", "SOURCE_URL", "UNIVERSAL_SITE_ID", "CREATIVE_ID",
          "AUCTION_ID", "IO_NAME", "LI_NAME", "DSP_NAME", "vertical", "DEVICE_NAME")

PARSE_EXCHANGE_CONFIG = """WITH v AS (SELECT adrequestid,
  CASE WHEN json_valid(exconfig) THEN exconfig END AS j FROM impression_log WHERE exconfig IS NOT NULL)
SELECT adrequestid, coalesce(json_type(j) = 'OBJECT', false) AS valid,
  json_extract_string(j, '$.pdata.intent.AD_SIZE') AS ad_size,
  json_extract_string(j, '$.pdata.intent.DSP_KEY') AS dsp_key, """ + ", ".join(
    f"json_extract_string(j, '$.pdata.{x}') AS {x.lower()}" for x in _PDATA) + " FROM v"

PARSE_CREATIVE_METADATA = """WITH v AS (SELECT adrequestid,
  CASE WHEN json_valid(dsMetaData_v2) THEN dsMetaData_v2 END AS j
  FROM impression_log WHERE dsMetaData_v2 IS NOT NULL)
SELECT adrequestid, json_extract_string(j, '$.ZIP.mainDSrowID') AS segment,
  json_extract_string(j, '$.ZIP.rowID') AS row_id,
  json_extract_string(j, '$.ZIP.data.store_id') AS store_id,
  json_extract_string(j, '$.ZIP.data.zipcode') AS store_zip FROM v"""

_ROW_LEAVES = ("rowid", "heading", "adSize", "url", "dayofweek", "html")

PARSE_CREATIVE_ROWS = """WITH v AS (SELECT adrequestid,
  CASE WHEN json_valid(dsData) THEN dsData END AS j FROM impression_log WHERE dsData IS NOT NULL),
e AS (
  SELECT adrequestid, CAST(p AS INTEGER) AS pos, json_extract(j, '$[' || p || ']') AS el
  FROM v, range(CAST(CASE WHEN json_type(j) = 'ARRAY' THEN json_array_length(j) ELSE 0 END AS BIGINT)) r(p)
  UNION ALL SELECT adrequestid, 0, json_extract(j, '$') FROM v WHERE json_type(j) = 'OBJECT'
  UNION ALL SELECT adrequestid, NULL, NULL FROM v
    WHERE j IS NULL OR json_type(j) NOT IN ('ARRAY', 'OBJECT')
       OR (json_type(j) = 'ARRAY' AND json_array_length(j) = 0))
SELECT adrequestid, pos, """ + ", ".join(
    f"json_extract_string(el, '$.{x}') AS {x}" for x in _ROW_LEAVES) + " FROM e"

SAMPLE_NEGATIVE_IDS = f"""WITH {EXAMPLES_CTE},
c AS (SELECT DISTINCT adrequestid FROM examples WHERE click = 0 AND adrequestid IS NOT NULL),
r AS (SELECT adrequestid, row_number() OVER (ORDER BY md5('drop:42:' || adrequestid), adrequestid) AS rank FROM c)
SELECT adrequestid, CAST(rank AS BIGINT) AS rank FROM r WHERE rank <= 100000"""

_CHOSEN = f"""{EXAMPLES_CTE},
cand AS (SELECT DISTINCT adrequestid FROM examples WHERE click = 0 AND adrequestid IS NOT NULL),
chosen AS (SELECT adrequestid FROM (SELECT adrequestid, row_number() OVER
  (ORDER BY md5('drop:42:' || adrequestid), adrequestid) AS rank FROM cand) WHERE rank <= 100000),
kept AS (SELECT * FROM examples e WHERE NOT EXISTS
  (SELECT 1 FROM chosen c WHERE c.adrequestid = e.adrequestid))"""

DOWNSAMPLE_NEGATIVES = f"WITH {_CHOSEN} SELECT adrequestid, maindsrowid, click FROM kept"

_SPLIT = "CASE WHEN substr(md5('42:' || adrequestid), 1, 8) < 'b3333333' THEN 'train' ELSE 'test' END"

TRAIN_TEST_SPLIT = f"""WITH {EXAMPLES_CTE}
SELECT adrequestid, maindsrowid, click, {_SPLIT} AS split FROM examples"""

_LEVELS = f"""{EXAMPLES_CTE},
fv AS ({_FIELD_VALUES}),
levels AS (SELECT field_pos, field, value, count(*) AS count FROM fv GROUP BY ALL),
vocab AS (SELECT field_pos, field, value, count,
  CAST(row_number() OVER (ORDER BY field_pos, count DESC, value COLLATE C) - 1 AS INTEGER) AS index
  FROM levels),
blocks AS (SELECT field_pos, min(index) AS block_start FROM vocab GROUP BY field_pos)"""

FIELD_LEVEL_COUNTS = f"WITH {_LEVELS} SELECT field, value, count FROM levels"

BUILD_VOCABULARY = f"""WITH {_LEVELS}
SELECT index, field, value, field || '_' || value AS token, count FROM vocab"""

# New levels follow the stored ones day by day, in the order of each day's own vocabulary.
LASTING_VOCABULARY = f"""WITH {_LEVELS},
by_day AS (SELECT field_pos, field, value, log_date, count(*) AS n FROM fv GROUP BY ALL),
seen AS (SELECT field_pos, field, value, min(log_date) AS first_date, max(log_date) AS last_date,
  arg_min(n, log_date) AS first_count, CAST(sum(n) AS BIGINT) AS count FROM by_day GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY first_date, field_pos, first_count DESC, value COLLATE C) - 1 AS INTEGER) AS index,
  field, value, field || '_' || value AS token, first_date, last_date, count FROM seen"""

VOCABULARY_STATS = f"""WITH {_LEVELS}
SELECT count(DISTINCT field) AS n_fields, count(*) AS n_tokens, CAST(max(index) AS INTEGER) AS max_index
FROM vocab"""

_TOKENS = f"""{_LEVELS},
tok AS (SELECT fv.row_key, fv.maindsrowid, fv.click, fv.adrequestid, fv.field_pos, v.index,
  CAST(v.index - b.block_start AS INTEGER) AS local_idx, v.field || '_' || v.value AS token
  FROM fv JOIN vocab v USING (field_pos, value) JOIN blocks b USING (field_pos))"""

INDEX_CATEGORIES = f"""WITH {_TOKENS}
SELECT adrequestid, maindsrowid, click, list(local_idx ORDER BY field_pos) AS local_idx
FROM tok GROUP BY row_key, adrequestid, maindsrowid, click"""

ACTIVE_FEATURE_INDICES = f"""WITH {_TOKENS}
SELECT adrequestid, maindsrowid, click, list(index ORDER BY index) AS indices,
  CAST((SELECT count(*) FROM vocab) AS INTEGER) AS width
FROM tok GROUP BY row_key, adrequestid, maindsrowid, click"""

RESOLVE_TOKEN_NAMES = f"""WITH {_TOKENS}
SELECT adrequestid, list(token ORDER BY index) AS tokens FROM tok GROUP BY row_key, adrequestid"""

SEGMENT_ACTIVE_TOKENS = f"""WITH {_TOKENS}
SELECT maindsrowid AS segment, index, token, count(*) AS rows FROM tok
WHERE maindsrowid IS NOT NULL AND {_SPLIT} = 'train' GROUP BY ALL"""

DISTINCT_SEGMENTS = f"WITH {EXAMPLES_CTE} SELECT DISTINCT maindsrowid AS segment FROM examples"

SEGMENT_CLASS_COUNTS = f"""WITH {EXAMPLES_CTE}
SELECT maindsrowid AS segment, count(*) AS rows, count(*) FILTER (WHERE click = 0) AS non_click,
  count(*) FILTER (WHERE click = 1) AS clicks FROM examples GROUP BY maindsrowid"""

_SPLIT_COUNTS = f"""{EXAMPLES_CTE},
s AS (SELECT maindsrowid AS segment, click, {_SPLIT} AS split FROM examples),
counts AS (SELECT segment,
  count(*) FILTER (WHERE split = 'train') AS train_dp,
  count(*) FILTER (WHERE split = 'train' AND click = 0) AS train_non_click,
  count(*) FILTER (WHERE split = 'train' AND click = 1) AS train_click,
  count(*) FILTER (WHERE split = 'test') AS test_dp,
  count(*) FILTER (WHERE split = 'test' AND click = 0) AS test_non_click,
  count(*) FILTER (WHERE split = 'test' AND click = 1) AS test_click
  FROM s GROUP BY segment)"""

SEGMENT_TRAIN_TEST_COUNTS = f"WITH {_SPLIT_COUNTS} SELECT * FROM counts"

SEGMENT_STATUS = f"""WITH {_SPLIT_COUNTS}
SELECT segment, CASE WHEN segment IS NULL THEN 'null_segment' WHEN train_dp = 0 THEN 'empty_train'
  WHEN train_click = 0 OR train_non_click = 0 THEN 'single_class' ELSE 'ok' END AS status,
  train_dp, train_click FROM counts"""

VOCABULARY_FILE_LINES = f"""WITH {_LEVELS}
SELECT index, CAST(index AS VARCHAR) || chr(9) || replace(replace(replace(replace(
  field || '_' || value, '\\', '\\\\'), chr(9), '\\t'), chr(13), '\\r'), chr(10), '\\n') AS line
FROM vocab"""

CLICK_RATE_BY_TOKEN = f"""WITH {EXAMPLES_CTE}, fv AS ({_FIELD_VALUES})
SELECT maindsrowid AS segment, field, value, count(*) AS rows, CAST(sum(click) AS BIGINT) AS clicks,
  sum(click) / count(*) AS ctr FROM fv GROUP BY ALL"""

LOCAL_HOUR_CTR = f"""WITH {EXAMPLES_CTE}
SELECT adid, day, hr, count(*) AS rows, CAST(sum(click) AS BIGINT) AS clicks,
  sum(click) / count(*) AS ctr FROM examples GROUP BY ALL"""

NULL_FEATURE_RATES = f"""WITH {EXAMPLES_CTE}, fv AS ({_FIELD_VALUES}),
m AS (SELECT field, CASE WHEN field IN ('hr', 'minute', 'day') THEN e.unreadable_time
  ELSE value = 'null' END AS missing FROM fv JOIN examples e USING (row_key))
SELECT field, count(*) AS rows, count(*) FILTER (WHERE missing) AS null_rows,
  count(*) FILTER (WHERE missing) / count(*) AS null_share FROM m GROUP BY field"""

# Current published run per creative: latest trained_at, ties to the
# greater model_id; exactly repeated lines once.
REGISTRY_CTE = """runs AS (SELECT segment, model_id, max(trained_at) AS t FROM model_weights GROUP BY ALL),
cur AS (SELECT segment, model_id FROM (SELECT *, row_number() OVER
  (PARTITION BY segment ORDER BY t DESC, model_id DESC) AS rn FROM runs) WHERE rn = 1),
reg AS (SELECT DISTINCT ON (w.segment, w.model_id, w.token) w.segment, w.token, w.model_id,
  w.weight, w.trained_at FROM model_weights w JOIN cur USING (segment, model_id))"""

MODEL_REGISTRY_UPSERT = f"WITH {REGISTRY_CTE} SELECT * FROM reg"

_SCORED = f"""{EXAMPLES_CTE}, {REGISTRY_CTE},
fv AS ({_FIELD_VALUES}),
z AS (SELECT fv.row_key, fv.maindsrowid AS segment, fv.click, fv.adrequestid,
  sum(coalesce(r.weight, 0)) AS zt
  FROM fv JOIN (SELECT DISTINCT segment FROM reg) s ON s.segment = fv.maindsrowid
  LEFT JOIN reg r ON r.segment = fv.maindsrowid AND r.token = fv.field || '_' || fv.value
  GROUP BY ALL),
scored AS (SELECT z.adrequestid, z.segment, c.model_id, z.click,
  1 / (1 + exp(-(z.zt + coalesce(b.weight, 0)))) AS probability,
  CAST(1 / (1 + exp(-(z.zt + coalesce(b.weight, 0)))) > 0.5 AS INTEGER) AS prediction
  FROM z JOIN cur c USING (segment)
  LEFT JOIN (SELECT segment, weight FROM reg WHERE token = 'bias') b USING (segment)),
conf AS (SELECT segment, count(*) AS rows,
  count(*) FILTER (WHERE click = 1 AND prediction = 1) AS tp,
  count(*) FILTER (WHERE click = 0 AND prediction = 0) AS tn,
  count(*) FILTER (WHERE click = 0 AND prediction = 1) AS fp,
  count(*) FILTER (WHERE click = 1 AND prediction = 0) AS fn FROM scored GROUP BY segment),
metrics AS (SELECT *, CAST(tp + tn AS DOUBLE) / nullif(rows, 0) AS accuracy,
  CAST(tp AS DOUBLE) / nullif(tp + fp, 0) AS precision,
  CAST(tp AS DOUBLE) / nullif(tp + fn, 0) AS recall,
  CAST(tn AS DOUBLE) / nullif(tp + tn, 0) AS legacy_recall FROM conf),
ratios AS (SELECT *, 2 * precision * recall / nullif(precision + recall, 0) AS f1,
  2 * precision * legacy_recall / nullif(precision + legacy_recall, 0) AS legacy_f1 FROM metrics),
cells AS (SELECT segment, probability AS s, count(*) FILTER (WHERE click = 1) AS p,
  count(*) FILTER (WHERE click = 0) AS n FROM scored GROUP BY ALL),
run AS (SELECT *, sum(n) OVER (PARTITION BY segment ORDER BY s) AS cn FROM cells),
auc AS (SELECT segment, CAST(sum(p) AS BIGINT) AS positives, CAST(sum(n) AS BIGINT) AS negatives,
  CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (cn - n / 2.0)) / (sum(p) * sum(n)) END AS auc
  FROM run GROUP BY segment),
lcells AS (SELECT segment, prediction AS s, count(*) FILTER (WHERE click = 1) AS p,
  count(*) FILTER (WHERE click = 0) AS n FROM scored GROUP BY ALL),
lrun AS (SELECT *, sum(n) OVER (PARTITION BY segment ORDER BY s) AS cn FROM lcells),
lauc AS (SELECT segment,
  CASE WHEN sum(p) > 0 AND sum(n) > 0 THEN sum(p * (cn - n / 2.0)) / (sum(p) * sum(n)) END AS legacy_auc
  FROM lrun GROUP BY segment)"""

SCORE_WITH_PUBLISHED_WEIGHTS = f"WITH {_SCORED} SELECT * FROM scored"

CONFUSION_FROM_PUBLISHED_WEIGHTS = f"WITH {_SCORED} SELECT * FROM conf"

CLASSIFICATION_METRICS_FROM_PUBLISHED_WEIGHTS = f"""WITH {_SCORED}
SELECT segment, accuracy, precision, recall, f1, legacy_recall, legacy_f1 FROM ratios"""

ROC_AUC_FROM_PUBLISHED_WEIGHTS = f"""WITH {_SCORED}
SELECT segment, positives, negatives, auc, legacy_auc FROM auc JOIN lauc USING (segment)"""

SEGMENT_SUMMARY_FROM_PUBLISHED_WEIGHTS = f"""WITH {_SCORED}
SELECT r.segment, c.model_id, rows, tp + fn AS clicks, tp, tn, fp, fn, accuracy, precision, recall,
  f1, auc, legacy_auc FROM ratios r JOIN cur c USING (segment) JOIN auc USING (segment)
  JOIN lauc USING (segment)"""

SPLIT_MODEL_TOKENS = """WITH w AS (SELECT DISTINCT ON (model_id, token) * FROM model_weights)
SELECT model_id, segment, token, token = 'bias' AS is_bias,
  CASE WHEN token = 'bias' THEN NULL WHEN strpos(token, '_') > 0
       THEN substr(token, 1, strpos(token, '_') - 1) ELSE token END AS field,
  CASE WHEN token = 'bias' OR strpos(token, '_') = 0 THEN NULL
       ELSE substr(token, strpos(token, '_') + 1) END AS value,
  coalesce(CASE WHEN token = 'bias' THEN NULL WHEN strpos(token, '_') > 0
       THEN substr(token, 1, strpos(token, '_') - 1) ELSE token END IN (""" + ", ".join(
    f"'{f}'" for f in FEATURES) + """), false) AS known, weight FROM w"""

_SEGMENT = ("CASE WHEN json_valid(dsMetaData_v2) THEN "
            "json_extract_string(dsMetaData_v2, '$.ZIP.mainDSrowID') END")

CREATIVE_CLICK_COUNTS = f"""WITH i AS (SELECT adid, {_SEGMENT} AS segment, adrequestid, count(*) AS r
  FROM impression_log GROUP BY ALL),
c AS (SELECT adrequestid, count(*) AS n FROM click_log WHERE adrequestid IS NOT NULL GROUP BY ALL)
SELECT adid, segment, CAST(sum(r) AS BIGINT) AS impression_rows, count(i.adrequestid) AS requests,
  count(*) FILTER (WHERE n > 0) AS clicked_requests, CAST(coalesce(sum(n), 0) AS BIGINT) AS click_rows
FROM i LEFT JOIN c USING (adrequestid) GROUP BY adid, segment"""

ORPHAN_CLICKS = """SELECT adrequestid, count(*) AS click_rows, min(createdtime) AS first_click_ms,
  max(createdtime) AS last_click_ms FROM click_log c
WHERE adrequestid IS NOT NULL AND NOT EXISTS
  (SELECT 1 FROM impression_log i WHERE i.adrequestid = c.adrequestid)
GROUP BY adrequestid"""

DOUBLE_CLICK_COUNTS = """SELECT adrequestid, count(*) AS click_rows, count(DISTINCT createdtime) AS distinct_times,
  max(createdtime) - min(createdtime) AS span_ms FROM click_log WHERE adrequestid IS NOT NULL
GROUP BY adrequestid HAVING count(*) >= 2"""

LATE_CLICKS = """WITH i AS (SELECT adrequestid, min(log_date) AS impression_date, min(createdtime) AS impression_ms
  FROM impression_log GROUP BY ALL),
c AS (SELECT adrequestid, min(log_date) AS click_date, min(createdtime) AS first_click_ms
  FROM click_log WHERE adrequestid IS NOT NULL GROUP BY ALL)
SELECT adrequestid, impression_date, click_date, impression_ms, first_click_ms,
  first_click_ms - impression_ms AS delay_ms FROM i JOIN c USING (adrequestid)
WHERE click_date > impression_date"""

DAY_CUT_LABEL_LOSS = """WITH s AS (SELECT DISTINCT log_date, adrequestid FROM click_log WHERE adrequestid IS NOT NULL),
a AS (SELECT DISTINCT adrequestid FROM click_log WHERE adrequestid IS NOT NULL),
j AS (SELECT i.log_date, s.adrequestid IS NOT NULL AS same, a.adrequestid IS NOT NULL AS anyc
  FROM impression_log i LEFT JOIN s ON s.log_date = i.log_date AND s.adrequestid = i.adrequestid
  LEFT JOIN a ON a.adrequestid = i.adrequestid)
SELECT log_date, count(*) AS rows, count(*) FILTER (WHERE same) AS same_day_clicked,
  count(*) FILTER (WHERE anyc) AS any_clicked,
  count(*) FILTER (WHERE anyc) - count(*) FILTER (WHERE same) AS lost FROM j GROUP BY log_date"""

REPEATED_IMPRESSIONS = """SELECT adrequestid, count(*) AS rows,
  count(DISTINCT (adrequestid, createdtime, tzo, adid, campaignid, advertiserid, adformatId, zoneid,
    devicename, browser, os, contentHash, modelType, referer, zipcode, city, region, exconfig, dsData,
    dsMetaData_v2, log_date, log_hour)) AS distinct_rows,
  count(DISTINCT (log_date, log_hour)) AS log_hours,
  count(DISTINCT (adrequestid, createdtime, tzo, adid, campaignid, advertiserid, adformatId, zoneid,
    devicename, browser, os, contentHash, modelType, referer, zipcode, city, region, exconfig, dsData,
    dsMetaData_v2)) = 1 AS same_content
FROM impression_log GROUP BY adrequestid HAVING count(*) >= 2"""

LATE_LOGGED_IMPRESSIONS = """WITH l AS (SELECT (date_diff('day', DATE '1970-01-01', log_date) * 24 + log_hour)
  - CAST(floor(createdtime / 3600000.0) AS BIGINT) AS lag_hours FROM impression_log)
SELECT lag_hours, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share FROM l GROUP BY lag_hours"""

TZO_VALUE_AUDIT = f"""SELECT tzo, count(*) AS rows, {_TZO_MINUTES} AS minutes,
  {_TZO_MINUTES} IS NOT NULL AS readable FROM impression_log GROUP BY tzo"""

UNKNOWN_CREATIVES = f"""WITH s AS (SELECT {_SEGMENT} AS segment, adid FROM impression_log),
i AS (SELECT segment, adid, count(*) AS rows FROM s WHERE segment IS NOT NULL GROUP BY segment, adid)
SELECT segment, adid, rows, EXISTS (SELECT 1 FROM creative_feed f WHERE f.main_ds_row_id = i.segment) AS in_feed
FROM i WHERE NOT EXISTS (SELECT 1 FROM creative_feed f WHERE f.main_ds_row_id = i.segment AND f.adid = i.adid)"""

STREAM_DEDUPE_CLICKS = """SELECT adrequestid, createdtime, count(*) AS copies FROM click_log GROUP BY ALL"""

STREAM_HOURLY_AD_COUNTS = """WITH u AS (
  SELECT adid, createdtime, 1 AS i, 0 AS c FROM impression_log
  UNION ALL SELECT adid, createdtime, 0, 1 FROM click_log)
SELECT adid, make_timestamp(CAST(floor(createdtime / 3600000.0) AS BIGINT) * 3600000000) AS window_start,
  CAST(sum(i) AS BIGINT) AS impressions, CAST(sum(c) AS BIGINT) AS clicks FROM u GROUP BY ALL"""

STREAM_NEW_TOKENS = f"""WITH {EXAMPLES_CTE}, fv AS ({_FIELD_VALUES})
SELECT field, value, min(CAST(createdtime AS BIGINT)) AS first_seen_ms, count(*) AS rows
FROM fv GROUP BY field, value"""

STREAM_LABEL_IMPRESSIONS = """WITH c AS (SELECT adrequestid, createdtime FROM click_log WHERE adrequestid IS NOT NULL)
SELECT i.adrequestid, i.createdtime,
  CAST(EXISTS (SELECT 1 FROM c WHERE c.adrequestid = i.adrequestid AND c.createdtime BETWEEN
    i.createdtime AND i.createdtime + 86400000) AS INTEGER) AS click,
  (SELECT min(c.createdtime) FROM c WHERE c.adrequestid = i.adrequestid AND c.createdtime BETWEEN
    i.createdtime AND i.createdtime + 86400000) AS first_click_ms
FROM impression_log i"""

PAYLOAD_QUARANTINE = """WITH k AS (SELECT adrequestid, log_date, log_hour, exconfig, dsData, dsMetaData_v2,
  CASE WHEN json_valid(exconfig) THEN json_type(exconfig) END AS ke,
  CASE WHEN json_valid(dsData) THEN json_type(dsData) END AS kd,
  CASE WHEN json_valid(dsMetaData_v2) THEN json_type(dsMetaData_v2) END AS km
  FROM impression_log),
p AS (
  SELECT adrequestid, log_date, log_hour, 'exconfig' AS payload,
    CASE WHEN exconfig IS NULL THEN 'null' WHEN ke IS NULL THEN 'malformed'
         WHEN ke <> 'OBJECT' THEN 'wrong_shape' END AS problem FROM k
  UNION ALL
  SELECT adrequestid, log_date, log_hour, 'dsMetaData_v2',
    CASE WHEN dsMetaData_v2 IS NULL THEN 'null' WHEN km IS NULL THEN 'malformed'
         WHEN km <> 'OBJECT' THEN 'wrong_shape'
         WHEN coalesce(json_type(dsMetaData_v2, '$.ZIP.mainDSrowID') NOT IN
           ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE'), true) THEN 'no_segment' END FROM k
  UNION ALL
  SELECT adrequestid, log_date, log_hour, 'dsData',
    CASE WHEN dsData IS NULL THEN 'null' WHEN kd IS NULL THEN 'malformed'
         WHEN kd NOT IN ('ARRAY', 'OBJECT') THEN 'wrong_shape'
         WHEN kd = 'ARRAY' AND json_array_length(dsData) = 0 THEN 'empty' END FROM k)
SELECT * FROM p WHERE problem IS NOT NULL"""

PUBLISHED_MODEL_CALIBRATION = f"""WITH {_SCORED}
SELECT segment, model_id, CAST(least(floor(probability * 10), 9) AS INTEGER) AS bucket, count(*) AS rows,
  avg(probability) AS mean_probability, CAST(sum(click) AS BIGINT) AS clicks,
  sum(click) / count(*) AS click_rate FROM scored GROUP BY ALL"""

PUBLISHED_WEIGHT_DRIFT = """WITH w AS (SELECT DISTINCT ON (model_id, token) * FROM model_weights),
runs AS (SELECT segment, model_id, max(trained_at) AS t FROM w GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY segment ORDER BY t DESC, model_id DESC) AS rk FROM runs),
two AS (SELECT * FROM ranked WHERE rk <= 2 AND segment IN
  (SELECT segment FROM ranked GROUP BY segment HAVING count(*) >= 2)),
tagged AS (SELECT w.segment, w.token, w.weight, two.rk FROM w JOIN two USING (segment, model_id)),
ids AS (SELECT segment, max(CASE WHEN rk = 1 THEN model_id END) AS latest_model_id,
  max(CASE WHEN rk = 2 THEN model_id END) AS previous_model_id FROM two GROUP BY segment)
SELECT t.segment, t.token, latest_model_id, previous_model_id,
  max(CASE WHEN rk = 1 THEN weight END) AS latest_weight,
  max(CASE WHEN rk = 2 THEN weight END) AS previous_weight,
  max(CASE WHEN rk = 1 THEN weight END) - max(CASE WHEN rk = 2 THEN weight END) AS delta
FROM tagged t JOIN ids USING (segment) GROUP BY t.segment, t.token, latest_model_id, previous_model_id"""

CREATIVE_FEED_DRIFT = f"""WITH i AS (SELECT {_SEGMENT} AS segment,
  CASE WHEN json_valid(dsData) THEN CASE json_type(dsData) WHEN 'ARRAY' THEN json_extract(dsData, '$[0]')
    WHEN 'OBJECT' THEN json_extract(dsData, '$') END END AS f FROM impression_log),
m AS (SELECT main_ds_row_id AS segment, heading, adSize, url FROM creative_feed WHERE rowid = main_ds_row_id),
j AS (SELECT i.segment,
  json_extract_string(f, '$.heading') IS DISTINCT FROM m.heading AS dh,
  json_extract_string(f, '$.adSize') IS DISTINCT FROM m.adSize AS da,
  json_extract_string(f, '$.url') IS DISTINCT FROM m.url AS du
  FROM i JOIN m ON i.segment = m.segment)
SELECT segment, count(*) AS rows, count(*) FILTER (WHERE dh) AS heading_differs,
  count(*) FILTER (WHERE da) AS adsize_differs, count(*) FILTER (WHERE du) AS url_differs,
  count(*) FILTER (WHERE NOT (dh OR da OR du)) AS all_match FROM j GROUP BY segment"""

_KEPT = "adid IN (7529, 7530) AND exconfig IS NOT NULL AND dsData IS NOT NULL AND dsMetaData_v2 IS NOT NULL"

EXAMPLE_STORE_DAILY_MERGE = f"""WITH c AS (SELECT adrequestid, min(log_date) AS click_date FROM click_log GROUP BY ALL),
i AS (SELECT adrequestid, min(log_date) AS first_date, arg_min({_SEGMENT}, (log_date, log_hour)) AS maindsrowid
  FROM impression_log WHERE {_KEPT} GROUP BY ALL)
SELECT adrequestid, maindsrowid, first_date, CAST(click_date IS NOT NULL AS INTEGER) AS click, click_date,
  coalesce(click_date > first_date, false) AS corrected FROM i LEFT JOIN c USING (adrequestid)"""

SERVING_POLICY_LIFT = """WITH r AS (SELECT i.adid, modelType AS policy, count(DISTINCT i.adrequestid) AS requests,
    count(DISTINCT c.adrequestid) AS clicked
  FROM impression_log i LEFT JOIN click_log c USING (adrequestid) WHERE modelType IS NOT NULL GROUP BY ALL),
b AS (SELECT r.*, r.clicked / r.requests AS ctr, o.requests AS r0, o.clicked / o.requests AS ctr0,
    (r.clicked + o.clicked) / (r.requests + o.requests) AS p
  FROM r LEFT JOIN r o ON r.adid IS NOT DISTINCT FROM o.adid AND o.policy = 'RANDOM' AND r.policy <> 'RANDOM')
SELECT adid, policy, requests, clicked, ctr, ctr / nullif(ctr0, 0) - 1 AS lift,
  (ctr - ctr0) / nullif(sqrt(p * (1 - p) * (1 / requests + 1 / r0)), 0) AS z FROM b"""

# Scores of any run: each example's tokens against the weights of every run of its creative.
MODEL_RELEASE_CHECK = f"""WITH {EXAMPLES_CTE}, fv AS ({_FIELD_VALUES}),
w AS (SELECT DISTINCT ON (model_id, token) * FROM model_weights),
r AS (SELECT segment, model_id, row_number() OVER (PARTITION BY segment ORDER BY max(trained_at) DESC, model_id DESC) AS age
  FROM w GROUP BY segment, model_id),
p AS (SELECT n.segment, n.model_id AS new_model_id, o.model_id AS old_model_id
  FROM r n JOIN r o ON n.segment = o.segment AND n.age = 1 AND o.age = 2),
z AS (SELECT fv.row_key, r.segment, r.age, fv.click, sum(coalesce(w.weight, 0)) + coalesce(any_value(b.weight), 0) AS z
  FROM fv JOIN r ON r.segment = fv.maindsrowid AND r.age <= 2
  LEFT JOIN w ON w.model_id = r.model_id AND w.token = fv.field || '_' || fv.value
  LEFT JOIN w b ON b.model_id = r.model_id AND b.token = 'bias' GROUP BY ALL),
l AS (SELECT segment, count(*) FILTER (WHERE age = 1) AS rows, count(*) FILTER (WHERE age = 1 AND click = 1) AS clicks,
    avg(ln(1 + exp(CASE WHEN click = 1 THEN -z ELSE z END))) FILTER (WHERE age = 1) AS new_loss,
    avg(ln(1 + exp(CASE WHEN click = 1 THEN -z ELSE z END))) FILTER (WHERE age = 2) AS old_loss FROM z GROUP BY segment)
SELECT segment, new_model_id, old_model_id, coalesce(rows, 0) AS rows, coalesce(clicks, 0) AS clicks, new_loss, old_loss,
  CASE WHEN rows IS NULL THEN 'no_traffic' WHEN new_loss - old_loss > 1e-9 THEN 'roll_back' ELSE 'keep_new' END AS decision
FROM p LEFT JOIN l USING (segment)"""

# Every candidate scores every request with its own feed values put in.
SERVING_CHOICE_REPLAY = f"""WITH {EXAMPLES_CTE}, {REGISTRY_CTE}, fv AS ({_FIELD_VALUES}),
feed AS (SELECT rowid AS segment, CAST(adid AS VARCHAR) AS adid, html, adSize, dayofweek, heading, url FROM creative_feed
  WHERE rowid = main_ds_row_id AND rowid IN (SELECT segment FROM reg)),
own AS (SELECT segment, field, coalesce(v, 'null') AS value FROM (SELECT segment, unnest(['html', 'adSize', 'dayofweek', 'heading', 'url']) AS field,
  unnest([html, adSize, dayofweek, heading, url]) AS v FROM feed)),
rows AS (SELECT row_key, e.adid, maindsrowid, click FROM examples e JOIN feed f ON f.segment = maindsrowid AND f.adid = e.adid
  WHERE modeltype = 'RANDOM'),
t AS (SELECT r.row_key, r.adid, r.maindsrowid, r.click, f.segment, fv.field || '_' || coalesce(o.value, fv.value) AS token
  FROM rows r JOIN feed f ON f.adid = r.adid JOIN fv ON fv.row_key = r.row_key
  LEFT JOIN own o ON o.segment = f.segment AND o.field = fv.field
  UNION ALL SELECT r.row_key, r.adid, r.maindsrowid, r.click, f.segment, 'bias' FROM rows r JOIN feed f ON f.adid = r.adid),
z AS (SELECT t.row_key, t.adid, t.maindsrowid, t.click, t.segment, round(sum(coalesce(weight, 0)), 9) AS z
  FROM t LEFT JOIN reg ON reg.segment = t.segment AND reg.token = t.token GROUP BY ALL),
c AS (SELECT adid, maindsrowid, click, segment = maindsrowid AS matched
  FROM z QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY z DESC, segment) = 1),
s AS (SELECT *, 1 / count(*) OVER (PARTITION BY adid, maindsrowid) AS w FROM c)
SELECT adid, count(*) AS rows, CAST(sum(click) AS BIGINT) AS clicks, sum(click) / count(*) AS ctr,
  count(*) FILTER (WHERE matched) AS matched_rows, count(*) FILTER (WHERE matched AND click = 1) AS matched_clicks,
  sum(w * click) FILTER (WHERE matched) / sum(w) FILTER (WHERE matched) AS policy_ctr FROM s GROUP BY adid"""

STREAM_MODEL_HEALTH = f"""WITH {_SCORED},
t AS (SELECT e.row_key, e.adrequestid, CAST(e.createdtime AS BIGINT) AS ms, s.segment, s.model_id,
    1 / (1 + exp(-(z.zt + coalesce(b.weight, 0)))) AS probability
  FROM examples e JOIN cur s ON s.segment = e.maindsrowid JOIN z USING (row_key)
  LEFT JOIN reg b ON b.segment = s.segment AND b.token = 'bias'),
d AS (SELECT t.*, EXISTS (FROM click_log c WHERE c.adrequestid = t.adrequestid
    AND c.createdtime BETWEEN ms AND ms + 86400000) AS clicked FROM t)
SELECT segment, CAST(make_timestamp(ms * 1000) AS DATE) AS event_date, model_id, count(*) AS rows,
  count(*) FILTER (WHERE clicked) AS clicks, sum(probability) AS expected_clicks,
  count(*) FILTER (WHERE clicked) / nullif(sum(probability), 0) AS ratio FROM d GROUP BY ALL"""

ORACLE_SQL = {
    "stream_model_health": STREAM_MODEL_HEALTH,
    "example_store_daily_merge": EXAMPLE_STORE_DAILY_MERGE,
    "serving_policy_lift": SERVING_POLICY_LIFT,
    "model_release_check": MODEL_RELEASE_CHECK,
    "serving_choice_replay": SERVING_CHOICE_REPLAY,
    "labelled_examples": LABELLED_EXAMPLES,
    "impressions_for_log_day": IMPRESSIONS_FOR_LOG_DAY,
    "allowlisted_impressions": ALLOWLISTED_IMPRESSIONS,
    "complete_payload_impressions": COMPLETE_PAYLOAD_IMPRESSIONS,
    "label_impressions": LABEL_IMPRESSIONS,
    "label_impressions_fanout": LABEL_IMPRESSIONS_FANOUT,
    "parse_tz_offset": PARSE_TZ_OFFSET,
    "user_local_time_parts": USER_LOCAL_TIME_PARTS,
    "parse_exchange_config": PARSE_EXCHANGE_CONFIG,
    "parse_creative_rows": PARSE_CREATIVE_ROWS,
    "parse_creative_metadata": PARSE_CREATIVE_METADATA,
    "sample_negative_ids": SAMPLE_NEGATIVE_IDS,
    "downsample_negatives": DOWNSAMPLE_NEGATIVES,
    "train_test_split": TRAIN_TEST_SPLIT,
    "field_level_counts": FIELD_LEVEL_COUNTS,
    "build_vocabulary": BUILD_VOCABULARY,
    "lasting_vocabulary": LASTING_VOCABULARY,
    "vocabulary_stats": VOCABULARY_STATS,
    "index_categories": INDEX_CATEGORIES,
    "active_feature_indices": ACTIVE_FEATURE_INDICES,
    "resolve_token_names": RESOLVE_TOKEN_NAMES,
    "segment_active_tokens": SEGMENT_ACTIVE_TOKENS,
    "distinct_segments": DISTINCT_SEGMENTS,
    "segment_class_counts": SEGMENT_CLASS_COUNTS,
    "segment_train_test_counts": SEGMENT_TRAIN_TEST_COUNTS,
    "segment_status": SEGMENT_STATUS,
    "vocabulary_file_lines": VOCABULARY_FILE_LINES,
    "click_rate_by_token": CLICK_RATE_BY_TOKEN,
    "local_hour_ctr": LOCAL_HOUR_CTR,
    "null_feature_rates": NULL_FEATURE_RATES,
    "model_registry_upsert": MODEL_REGISTRY_UPSERT,
    "score_with_published_weights": SCORE_WITH_PUBLISHED_WEIGHTS,
    "confusion_from_published_weights": CONFUSION_FROM_PUBLISHED_WEIGHTS,
    "classification_metrics_from_published_weights": CLASSIFICATION_METRICS_FROM_PUBLISHED_WEIGHTS,
    "roc_auc_from_published_weights": ROC_AUC_FROM_PUBLISHED_WEIGHTS,
    "segment_summary_from_published_weights": SEGMENT_SUMMARY_FROM_PUBLISHED_WEIGHTS,
    "split_model_tokens": SPLIT_MODEL_TOKENS,
    "published_model_calibration": PUBLISHED_MODEL_CALIBRATION,
    "published_weight_drift": PUBLISHED_WEIGHT_DRIFT,
    "creative_click_counts": CREATIVE_CLICK_COUNTS,
    "orphan_clicks": ORPHAN_CLICKS,
    "double_click_counts": DOUBLE_CLICK_COUNTS,
    "late_clicks": LATE_CLICKS,
    "day_cut_label_loss": DAY_CUT_LABEL_LOSS,
    "payload_quarantine": PAYLOAD_QUARANTINE,
    "repeated_impressions": REPEATED_IMPRESSIONS,
    "late_logged_impressions": LATE_LOGGED_IMPRESSIONS,
    "tzo_value_audit": TZO_VALUE_AUDIT,
    "unknown_creatives": UNKNOWN_CREATIVES,
    "creative_feed_drift": CREATIVE_FEED_DRIFT,
    "stream_dedupe_clicks": STREAM_DEDUPE_CLICKS,
    "stream_hourly_ad_counts": STREAM_HOURLY_AD_COUNTS,
    "stream_new_tokens": STREAM_NEW_TOKENS,
    "stream_label_impressions": STREAM_LABEL_IMPRESSIONS,
}
