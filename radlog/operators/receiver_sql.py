"""Reference SQL (DuckDB dialect) for the receiver-log reports.

Each constant states what one report returns, computed directly over the line
table ``server_log_lines`` with plain SQL: tokens by ``string_split`` on single
spaces, the time by a shape check and a cast, the payload by ``split_part``.
The tests run these statements in DuckDB over the same Parquet files and
compare their rows with the Spark jobs.
"""

# White space removed from both ends of a line or message.
_STRIP = r"'^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$'"
# A valid time: yyyy-MM-dd HH:mm:ss with an optional '.' or ',' fraction of 1 to 6 digits.
_TIME_SHAPE = r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}([.,]\d{1,6})?'"

# Every line of the table with its tokens, time, module, level and message.
TOKENIZED_LINES_SQL = f"""
SELECT log_file, line_no, line, collected_at, len(t) AS ntokens, t[3] AS module, t[4] AS level,
       CASE WHEN regexp_full_match(t[1] || ' ' || t[2], {_TIME_SHAPE})
            THEN TRY_CAST(replace(t[1] || ' ' || t[2], ',', '.') AS TIMESTAMP) END AS time,
       regexp_replace(array_to_string(t[5:], ' '), {_STRIP}, '', 'g') AS message
FROM (SELECT *, string_split(regexp_replace(line, {_STRIP}, '', 'g'), ' ') AS t
      FROM server_log_lines)
"""

# Store events: one per distinct (log_file, line_no) of receiver files.
STORE_EVENTS_SQL = f"""
SELECT DISTINCT log_file, line_no, time, 'C-STORE' AS type, module, level,
       CASE len(f) WHEN 3 THEN f[1] WHEN 4 THEN f[2] END AS study_uid,
       CASE len(f) WHEN 3 THEN f[2] WHEN 4 THEN f[3] END AS series_uid,
       CASE len(f) WHEN 3 THEN f[3] WHEN 4 THEN f[4] END AS instance_uid,
       CASE len(f) WHEN 4 THEN f[1] END AS accession
FROM (SELECT *, string_split(split_part(message, 'C-STORE: ', 2), ',') AS f
      FROM ({TOKENIZED_LINES_SQL}) tl
      WHERE starts_with(log_file, 'dicom_server_log_') AND contains(line, 'C-STORE')
        AND ntokens >= 4 AND time IS NOT NULL AND contains(message, 'C-STORE: '))
"""

# Receiver lines that mention C-STORE, have four tokens, and fail the time or payload rule.
STORE_REJECTS_SQL = f"""
SELECT DISTINCT log_file, line_no, line,
       CASE WHEN time IS NULL THEN 'bad_time' ELSE 'no_payload' END AS reason
FROM ({TOKENIZED_LINES_SQL}) tl
WHERE starts_with(log_file, 'dicom_server_log_') AND contains(line, 'C-STORE') AND ntokens >= 4
  AND (time IS NULL OR NOT contains(message, 'C-STORE: '))
"""

# Transfer minutes, distinct instance counts and bounds per (accession, study, series).
TRANSFER_REPORT_SQL = f"""
WITH k AS (SELECT * FROM ({STORE_EVENTS_SQL}) e WHERE study_uid IS NOT NULL AND series_uid IS NOT NULL),
st AS (SELECT study_uid, min(time) lo, max(time) hi, count(DISTINCT instance_uid) n FROM k GROUP BY 1),
se AS (SELECT study_uid, series_uid, min(time) lo, max(time) hi, count(DISTINCT instance_uid) n
       FROM k GROUP BY 1, 2)
SELECT d.accession, d.study_uid, d.series_uid,
       date_diff('microsecond', st.lo, st.hi) / 6e7 AS study_transfer_time,
       date_diff('microsecond', se.lo, se.hi) / 6e7 AS series_transfer_time,
       st.n AS instances_per_study, se.n AS instances_per_series,
       st.lo AS study_start_time, st.hi AS study_stop_time,
       se.lo AS series_start_time, se.hi AS series_stop_time
FROM (SELECT DISTINCT accession, study_uid, series_uid FROM k) d
JOIN st ON st.study_uid = d.study_uid
JOIN se ON se.study_uid = d.study_uid AND se.series_uid = d.series_uid
"""

# One row per study: bounds, minutes, distinct instances, events, series and accessions.
STUDY_TRANSFER_SUMMARY_SQL = f"""
SELECT study_uid, min(time) AS first_time, max(time) AS last_time,
       date_diff('microsecond', min(time), max(time)) / 6e7 AS transfer_minutes,
       count(DISTINCT instance_uid) AS instances, count(*) AS store_events,
       count(DISTINCT series_uid) AS series, count(DISTINCT accession) AS accessions
FROM ({STORE_EVENTS_SQL}) e WHERE study_uid IS NOT NULL GROUP BY study_uid
"""

# One row per (study, series): bounds, minutes, distinct instances and events.
SERIES_TRANSFER_SUMMARY_SQL = f"""
SELECT study_uid, series_uid, min(time) AS first_time, max(time) AS last_time,
       date_diff('microsecond', min(time), max(time)) / 6e7 AS transfer_minutes,
       count(DISTINCT instance_uid) AS instances, count(*) AS store_events
FROM ({STORE_EVENTS_SQL}) e WHERE study_uid IS NOT NULL AND series_uid IS NOT NULL
GROUP BY study_uid, series_uid
"""

# Distinct (accession, study, series) of all events, NULL as a value.
DISTINCT_SERIES_KEYS_SQL = f"""
SELECT DISTINCT accession, study_uid, series_uid FROM ({STORE_EVENTS_SQL}) e
"""

# Distinct accessions with their studies and first event time.
DISTINCT_ACCESSIONS_SQL = f"""
SELECT accession, count(DISTINCT study_uid) AS studies, min(time) AS first_time
FROM ({STORE_EVENTS_SQL}) e WHERE accession IS NOT NULL GROUP BY accession
"""

# Instances received at least twice within one series.
RESENT_INSTANCES_SQL = f"""
SELECT study_uid, series_uid, instance_uid, count(*) AS receipts,
       min(time) AS first_time, max(time) AS last_time
FROM ({STORE_EVENTS_SQL}) e
WHERE study_uid IS NOT NULL AND series_uid IS NOT NULL AND instance_uid IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) >= 2
"""

# Instances logged under two or more series of one study.
SPLIT_INSTANCES_SQL = f"""
SELECT study_uid, instance_uid, count(DISTINCT series_uid) AS series_count,
       list_sort(list(DISTINCT series_uid)) AS series_uids
FROM ({STORE_EVENTS_SQL}) e
WHERE study_uid IS NOT NULL AND instance_uid IS NOT NULL AND series_uid IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT series_uid) >= 2
"""

# Store events, distinct studies and distinct instance triples per clock hour.
HOURLY_STORE_VOLUME_SQL = f"""
SELECT date_trunc('hour', time) AS hour, count(*) AS store_events,
       count(DISTINCT study_uid) AS studies,
       count(DISTINCT CASE WHEN study_uid IS NOT NULL AND series_uid IS NOT NULL
                           AND instance_uid IS NOT NULL
                           THEN (study_uid, series_uid, instance_uid) END) AS instances
FROM ({STORE_EVENTS_SQL}) e GROUP BY 1
"""

# Consecutive distinct event times of a series more than ten minutes apart.
TRANSFER_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT study_uid, series_uid, time FROM ({STORE_EVENTS_SQL}) e
           WHERE study_uid IS NOT NULL AND series_uid IS NOT NULL),
g AS (SELECT study_uid, series_uid, time AS gap_end,
             lag(time) OVER (PARTITION BY study_uid, series_uid ORDER BY time) AS gap_start FROM d)
SELECT study_uid, series_uid, gap_start, gap_end,
       date_diff('microsecond', gap_start, gap_end) / 6e7 AS gap_minutes
FROM g WHERE date_diff('microsecond', gap_start, gap_end) / 6e7 > 10
"""

# Sending sessions per study, split at more than thirty minutes of silence.
TRANSFER_SESSIONS_SQL = f"""
WITH o AS (SELECT *, lag(time) OVER (PARTITION BY study_uid ORDER BY time) AS prev
           FROM ({STORE_EVENTS_SQL}) e WHERE study_uid IS NOT NULL),
m AS (SELECT *, sum(CASE WHEN prev IS NULL OR date_diff('microsecond', prev, time) / 6e7 > 30
                         THEN 1 ELSE 0 END)
                OVER (PARTITION BY study_uid ORDER BY time ROWS UNBOUNDED PRECEDING) AS sn FROM o)
SELECT study_uid, CAST(sn AS INTEGER) AS session_no, min(time) AS session_start,
       max(time) AS session_end, count(*) AS store_events,
       count(DISTINCT instance_uid) AS instances
FROM m GROUP BY study_uid, sn
"""

# The ten studies with the most store events, ties by study UID.
HEAVY_STUDIES_TOPK_SQL = f"""
WITH c AS (SELECT study_uid, count(*) AS store_events, count(DISTINCT instance_uid) AS instances
           FROM ({STORE_EVENTS_SQL}) e WHERE study_uid IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY store_events DESC, study_uid) AS INTEGER) AS rank,
       study_uid, store_events, instances
FROM c ORDER BY rank LIMIT 10
"""

# Per log file: selection, distinct lines, events, rejects, times and collection delay.
LOG_FILE_SUMMARY_SQL = f"""
WITH t AS (SELECT DISTINCT log_file, line_no, time, collected_at,
                  CASE WHEN contains(line, 'C-STORE') AND ntokens >= 4 AND time IS NOT NULL
                            AND contains(message, 'C-STORE: ') THEN 1 ELSE 0 END AS ev,
                  CASE WHEN contains(line, 'C-STORE') AND ntokens >= 4
                            AND (time IS NULL OR NOT contains(message, 'C-STORE: '))
                       THEN 1 ELSE 0 END AS rej
           FROM ({TOKENIZED_LINES_SQL}) tl),
l AS (SELECT log_file, line_no, max(time) AS time, max(collected_at) AS collected_at,
             max(ev) AS ev, max(rej) AS rej FROM t GROUP BY 1, 2)
SELECT log_file, starts_with(log_file, 'dicom_server_log_') AS selected,
       count(*) AS lines, CAST(sum(ev) AS BIGINT) AS store_events, CAST(sum(rej) AS BIGINT) AS rejects,
       min(time) AS first_time, max(time) AS last_time, max(collected_at) AS last_collected_at,
       date_diff('microsecond', max(time), max(collected_at)) / 6e7 AS collect_delay_minutes
FROM l GROUP BY log_file
"""

# Store events and distinct instances per five-minute window of event time.
WINDOWED_STORE_COUNTS_SQL = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, time) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, time) + INTERVAL 5 MINUTE AS window_end,
       count(*) AS store_events, count(DISTINCT instance_uid) AS instances
FROM ({STORE_EVENTS_SQL}) e GROUP BY 1
"""
