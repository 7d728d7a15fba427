"""Reference SQL (DuckDB dialect) for the AI worker-log reports.

Computed directly over ``ai_log_lines``; the tests compare the Spark jobs with
these statements over the same Parquet files.
"""

# White space removed from both ends of a line, or from its end only.
_STRIP = r"'^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$'"
_RSTRIP = r"'[ \t\n\r\f\v]+$'"
# A valid time: yyyy-MM-dd HH:mm:ss with an optional '.' or ',' fraction of 1 to 6 digits.
_TIME_SHAPE = r"'\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}([.,]\d{1,6})?'"

# Worker lines with tokens, time, parsability, module, level, message and job keys.
WORKER_LINES_SQL = f"""
SELECT *, ntokens >= 4 AND time IS NOT NULL AS parsable,
       CASE WHEN regexp_full_match(module, '[0-9]+_[0-9][^_]*') THEN split_part(module, '_', 1) END AS accession,
       CASE WHEN regexp_full_match(module, '[0-9]+_[0-9][^_]*') THEN split_part(module, '_', 2) END AS series_no
FROM (SELECT log_file, line_no, line, collected_at, len(t) AS ntokens, t[3] AS module, t[4] AS level,
             CASE WHEN regexp_full_match(t[1] || ' ' || t[2], {_TIME_SHAPE})
                  THEN TRY_CAST(replace(t[1] || ' ' || t[2], ',', '.') AS TIMESTAMP) END AS time,
             array_to_string(t[5:], ' ') AS message
      FROM (SELECT *, string_split(regexp_replace(line, {_STRIP}, '', 'g'), ' ') AS t
            FROM ai_log_lines WHERE contains(log_file, '_ai_log_')))
"""

# Stage events, one per distinct (log_file, line_no).
AI_EVENTS_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT log_file, line_no, time, accession, series_no,
         CASE WHEN contains(message, 'Start pipeline') THEN 'pipeline_start'
              WHEN contains(message, 'AIPipeline run time') THEN 'pipeline_end'
              WHEN contains(message, 'Pushing dicom to PACS') THEN 'push_start'
              WHEN contains(message, 'Releasing connection') THEN 'push_stop' END AS event
  FROM ({WORKER_LINES_SQL}) w WHERE parsable AND accession IS NOT NULL)
WHERE event IS NOT NULL
"""

# Unparsable worker lines with the first reason that applies.
AI_LOG_REJECTS_SQL = f"""
SELECT * FROM (
  SELECT DISTINCT log_file, line_no, line,
         CASE WHEN ntokens < 4 THEN 'short' WHEN time IS NULL THEN 'bad_time'
              WHEN regexp_matches(module, '^[0-9]+_[0-9]') AND NOT regexp_full_match(module, '[0-9]+_[0-9][^_]*')
              THEN 'bad_module' END AS reason
  FROM ({WORKER_LINES_SQL}) w)
WHERE reason IS NOT NULL
"""

# Latest stage times and signed durations in minutes per (accession, series_no).
AI_TIMING_REPORT_SQL = f"""
SELECT accession, series_no, pipeline_start, pipeline_end, push_start, push_stop,
       date_diff('microsecond', pipeline_start, pipeline_end) / 6e7 AS pipeline_time,
       date_diff('microsecond', push_start, push_stop) / 6e7 AS push_time,
       date_diff('microsecond', pipeline_start, push_stop) / 6e7 AS AI_plus_push
FROM (SELECT accession, series_no,
             max(time) FILTER (WHERE event = 'pipeline_start') AS pipeline_start,
             max(time) FILTER (WHERE event = 'pipeline_end') AS pipeline_end,
             max(time) FILTER (WHERE event = 'push_start') AS push_start,
             max(time) FILTER (WHERE event = 'push_stop') AS push_stop
      FROM ({AI_EVENTS_SQL}) e GROUP BY 1, 2)
"""

# Series started at least twice.
AI_RESTARTS_SQL = f"""
SELECT accession, series_no, count(*) AS starts, min(time) AS first_start, max(time) AS last_start
FROM ({AI_EVENTS_SQL}) e WHERE event = 'pipeline_start' GROUP BY 1, 2 HAVING count(*) >= 2
"""

# Series lacking a start, end, push or push stop.
AI_INCOMPLETE_RUNS_SQL = f"""
SELECT * FROM (
  SELECT accession, series_no,
         CASE WHEN pipeline_start IS NULL THEN 'no_start' WHEN pipeline_end IS NULL THEN 'no_end'
              WHEN push_start IS NULL THEN 'no_push' WHEN push_stop IS NULL THEN 'no_push_stop' END AS status,
         pipeline_start, pipeline_end, push_start, push_stop
  FROM ({AI_TIMING_REPORT_SQL}) r)
WHERE status IS NOT NULL
"""

# Series started and finished per day, with mean and longest processing minutes.
AI_DAILY_THROUGHPUT_SQL = f"""
SELECT CAST(pipeline_start AS DATE) AS day, count(*) AS series_started,
       count(pipeline_end) AS series_finished, avg(pipeline_time) AS avg_pipeline_minutes,
       max(pipeline_time) AS max_pipeline_minutes
FROM ({AI_TIMING_REPORT_SQL}) r WHERE pipeline_start IS NOT NULL GROUP BY 1
"""

# ERROR job lines with the unparsable lines that follow them.
AI_FAILURE_DETAILS_SQL = f"""
WITH d AS (SELECT DISTINCT log_file, line_no, line, time, parsable, level, message, accession, series_no
           FROM ({WORKER_LINES_SQL}) w),
o AS (SELECT *, max(CASE WHEN parsable THEN line_no END)
                OVER (PARTITION BY log_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS owner FROM d),
tb AS (SELECT log_file, owner, string_agg(regexp_replace(line, {_RSTRIP}, '', 'g'), chr(10) ORDER BY line_no) AS traceback
       FROM o WHERE NOT parsable AND owner IS NOT NULL GROUP BY 1, 2)
SELECT o.log_file, o.line_no, o.time, o.accession, o.series_no, o.message, tb.traceback
FROM o LEFT JOIN tb ON tb.log_file = o.log_file AND tb.owner = o.line_no
WHERE o.parsable AND o.accession IS NOT NULL AND o.level = 'ERROR'
"""

# Each job's model: the text after 'Loading model ' on its latest such line.
JOB_MODELS_SQL = f"""
SELECT accession, series_no, model FROM (
  SELECT accession, series_no, substr(message, instr(message, 'Loading model ') + 14) AS model,
         row_number() OVER (PARTITION BY accession, series_no
                            ORDER BY time DESC, log_file DESC, line_no DESC) AS rn
  FROM ({WORKER_LINES_SQL}) w
  WHERE parsable AND accession IS NOT NULL AND contains(message, 'Loading model '))
WHERE rn = 1
"""
# Each job's instance count: N of its latest 'Found N instances' line.
JOB_INSTANCES_SQL = f"""
SELECT accession, series_no, CAST(regexp_extract(message, '^Found ([0-9]+) instances$', 1) AS DOUBLE) AS instances
FROM (SELECT *, row_number() OVER (PARTITION BY accession, series_no
                                   ORDER BY time DESC, log_file DESC, line_no DESC) AS rn
      FROM ({WORKER_LINES_SQL}) w
      WHERE parsable AND accession IS NOT NULL AND regexp_full_match(message, 'Found [0-9]+ instances'))
WHERE rn = 1
"""

# Jobs, ended runs and mean processing minutes per AI model.
AI_MODEL_SUMMARY_SQL = f"""
SELECT m.model, count(*) AS jobs, count(r.pipeline_end) AS ended, avg(r.pipeline_time) AS avg_pipeline_minutes
FROM ({AI_TIMING_REPORT_SQL}) r LEFT JOIN ({JOB_MODELS_SQL}) m USING (accession, series_no)
GROUP BY m.model
"""

# Least-squares line of processing minutes against instances, per model.
AI_TIME_MODEL_SQL = f"""
SELECT m.model, count(*) AS jobs, regr_intercept(r.pipeline_time, i.instances) AS intercept,
       regr_slope(r.pipeline_time, i.instances) AS slope,
       CASE WHEN var_pop(r.pipeline_time) > 0
            THEN power(covar_pop(i.instances, r.pipeline_time), 2) / (var_pop(i.instances) * var_pop(r.pipeline_time))
       END AS r2
FROM ({AI_TIMING_REPORT_SQL}) r
JOIN ({JOB_INSTANCES_SQL}) i USING (accession, series_no)
LEFT JOIN ({JOB_MODELS_SQL}) m USING (accession, series_no)
WHERE r.pipeline_time > 0
GROUP BY m.model HAVING count(*) >= 2 AND count(DISTINCT i.instances) >= 2
"""

# Per worker and hour: runs, their minutes, and the most under way at the start of any of them.
AI_WORKER_LOAD_SQL = f"""
WITH marks AS (
  SELECT *, string_split(log_file, '_ai_log_')[1] AS worker FROM ({AI_EVENTS_SQL}) e
  WHERE event IN ('pipeline_start', 'pipeline_end')),
runs AS (
  SELECT worker, time AS s, next_time AS e FROM (
    SELECT *, lead(event) OVER w AS next_event, lead(time) OVER w AS next_time FROM marks
    WINDOW w AS (PARTITION BY worker, accession, series_no ORDER BY time, log_file, line_no))
  WHERE event = 'pipeline_start' AND next_event = 'pipeline_end' AND next_time > time),
parts AS (
  SELECT worker, hour, greatest(s, hour) AS s, least(e, hour + INTERVAL 1 HOUR) AS e
  FROM (SELECT *, unnest(generate_series(date_trunc('hour', s), e, INTERVAL 1 HOUR)) AS hour FROM runs) WHERE hour < e)
SELECT worker, hour, count(*) AS runs, sum(epoch_us(e) - epoch_us(s)) / 6e7 AS busy_minutes,
       max((SELECT count(*) FROM parts q WHERE q.worker = p.worker AND q.hour = p.hour AND q.s <= p.s AND q.e > p.s)) AS peak_runs
FROM parts p GROUP BY worker, hour
"""

# Per model, the last lines of tracebacks (or error messages) with their series and later ends.
AI_FAILURE_CAUSES_SQL = f"""
WITH f AS (SELECT accession, series_no, time, coalesce(
             list_filter(list_transform(string_split(coalesce(traceback, ''), chr(10)), lambda t: regexp_replace(t, {_STRIP}, '', 'g')),
                         lambda t: t <> '')[-1], regexp_replace(message, {_STRIP}, '', 'g')) AS cause
           FROM ({AI_FAILURE_DETAILS_SQL}) d),
j AS (SELECT accession, series_no, cause, count(*) AS errors, min(time) AS first_time, max(time) AS last_time FROM f GROUP BY 1, 2, 3),
e AS (SELECT accession, series_no, max(time) AS ended FROM ({AI_EVENTS_SQL}) x WHERE event = 'pipeline_end' GROUP BY 1, 2)
SELECT m.model, cause, CAST(sum(errors) AS BIGINT) AS errors, count(*) AS series, count(*) FILTER (WHERE ended > last_time) AS recovered,
       min(first_time) AS first_time, max(last_time) AS last_time
FROM j LEFT JOIN ({JOB_MODELS_SQL}) m USING (accession, series_no) LEFT JOIN e USING (accession, series_no)
GROUP BY 1, 2
"""
