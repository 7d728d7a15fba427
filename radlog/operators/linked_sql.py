"""Reference SQL (DuckDB dialect) for tree, key-export, archive and cross-source reports.

Tree documents are read with DuckDB's JSON functions; ``value(T)`` is
``json_extract_string(entry, '$.T.Value[0]')``.  The tests compare the Spark
jobs with these statements over the same Parquet files.
"""

from radlog.operators.ai_sql import JOB_MODELS_SQL, AI_TIMING_REPORT_SQL
from radlog.operators.receiver_sql import STORE_EVENTS_SQL, STUDY_TRANSFER_SUMMARY_SQL, TRANSFER_REPORT_SQL

# Documents that are valid JSON objects with a StudyList array.
_VALID_TREES = """
SELECT file_name, j FROM (SELECT file_name, CASE WHEN json_valid(doc) THEN doc END AS j FROM study_trees)
WHERE j IS NOT NULL AND json_type(j, '$.StudyList') = 'ARRAY'
"""

# One row per StudyList element, with its 1-based position.
_ENTRIES = f"""
SELECT file_name, CAST(i + 1 AS INTEGER) AS entry_no, json_extract(j, '$.StudyList[' || i || ']') AS st
FROM (SELECT file_name, j, unnest(range(CAST(json_array_length(j, '$.StudyList') AS BIGINT))) AS i FROM ({_VALID_TREES}) v)
"""

# One row per SeriesList element of each entry.
_SERIES = f"""
SELECT file_name, entry_no, CAST(k + 1 AS INTEGER) AS series_pos, st,
       json_extract(st, '$.SeriesList[' || k || ']') AS sr
FROM (SELECT *, unnest(range(CAST(coalesce(json_array_length(st, '$.SeriesList'), 0) AS BIGINT))) AS k FROM ({_ENTRIES}) e)
"""

# Files that are not valid JSON, or valid JSON without a StudyList array.
TREE_REJECTS_SQL = """
SELECT file_name, CASE WHEN NOT coalesce(json_valid(doc), false) THEN 'bad_json' ELSE 'no_study_list' END AS reason
FROM study_trees
WHERE NOT coalesce(json_valid(doc), false)
   OR coalesce(json_type(CASE WHEN json_valid(doc) THEN doc END, '$.StudyList'), '') <> 'ARRAY'
"""

# One row per study entry with code, description and first series' institution.
TREE_STUDIES_SQL = f"""
SELECT file_name, entry_no,
       json_extract_string(st, '$.StudyInstanceUID.Value[0]') AS study_uid,
       json_extract_string(st, '$.ProcedureCodeSequence.Value[0]."00080100".Value[0]') AS cpt,
       json_extract_string(st, '$.StudyDescription.Value[0]') AS study_description,
       json_extract_string(st, '$.SeriesList[0].InstitutionName.Value[0]') AS institution
FROM ({_ENTRIES}) e
"""

# One row per series entry with description, institution and listed instances.
TREE_SERIES_SQL = f"""
SELECT file_name, entry_no, series_pos,
       json_extract_string(st, '$.StudyInstanceUID.Value[0]') AS study_uid,
       json_extract_string(sr, '$.SeriesInstanceUID.Value[0]') AS series_uid,
       json_extract_string(sr, '$.SeriesDescription.Value[0]') AS series_description,
       json_extract_string(sr, '$.InstitutionName.Value[0]') AS institution,
       CAST(coalesce(json_array_length(sr, '$.InstanceList'), 0) AS BIGINT) AS instance_count
FROM ({_SERIES}) s
"""

# Facts of the study a '<study_uid>.json' file is named after; the last matching entry wins.
TREE_STUDY_FACTS_SQL = f"""
WITH m AS (SELECT *, substr(file_name, 1, length(file_name) - 5) AS u FROM ({_ENTRIES}) e
           WHERE suffix(file_name, '.json')
             AND json_extract_string(st, '$.StudyInstanceUID.Value[0]') = substr(file_name, 1, length(file_name) - 5)),
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY u ORDER BY entry_no DESC) AS rn FROM m) WHERE rn = 1),
n AS (SELECT s.file_name, s.entry_no, sum(coalesce(json_array_length(s.sr, '$.InstanceList'), 0)) AS n
      FROM ({_SERIES}) s GROUP BY 1, 2)
SELECT last.u AS study_uid,
       json_extract_string(st, '$.ProcedureCodeSequence.Value[0]."00080100".Value[0]') AS cpt,
       json_extract_string(st, '$.AccessionNumber.Value[0]') AS accession,
       json_extract_string(st, '$.SeriesList[#-1].InstitutionName.Value[0]') AS institution,
       CAST(coalesce(n.n, 0) AS BIGINT) AS ninstances
FROM last LEFT JOIN n ON n.file_name = last.file_name AND n.entry_no = last.entry_no
"""

# Tree files named after an accession of the transfer report.
TREES_FOR_ACCESSIONS_SQL = f"""
SELECT t.file_name, a.accession
FROM study_trees t JOIN (SELECT DISTINCT accession FROM ({TRANSFER_REPORT_SQL}) r WHERE accession IS NOT NULL) a
  ON t.file_name = a.accession || '.json'
"""

# The transfer summary with tree descriptions from valid accession-named trees.
DESCRIBED_TRANSFER_SUMMARY_SQL = f"""
WITH r AS ({TRANSFER_REPORT_SQL}),
f AS (SELECT file_name FROM ({TREES_FOR_ACCESSIONS_SQL}) x),
st AS (SELECT * FROM ({TREE_STUDIES_SQL}) s WHERE file_name IN (SELECT file_name FROM f)),
se AS (SELECT * FROM ({TREE_SERIES_SQL}) s WHERE file_name IN (SELECT file_name FROM f))
SELECT r.accession, r.study_uid, r.series_uid, r.study_transfer_time, r.series_transfer_time,
       r.instances_per_study, r.instances_per_series, st.cpt, st.study_description, st.institution,
       se.series_description
FROM r LEFT JOIN st ON st.study_uid = r.study_uid
LEFT JOIN se ON se.study_uid = r.study_uid AND se.series_uid = r.series_uid
"""

# Studies that received fewer distinct instances than their tree lists.
INCOMPLETE_STUDIES_SQL = f"""
WITH rcv AS (SELECT study_uid, count(DISTINCT instance_uid) AS received FROM ({STORE_EVENTS_SQL}) e
             WHERE study_uid IS NOT NULL GROUP BY 1)
SELECT f.study_uid, f.ninstances AS expected, rcv.received, f.ninstances - rcv.received AS missing
FROM ({TREE_STUDY_FACTS_SQL}) f JOIN rcv ON rcv.study_uid = f.study_uid
WHERE rcv.received < f.ninstances
"""

# Transfer time and size by tree procedure code and institution.
CPT_TRANSFER_STATS_SQL = f"""
SELECT f.cpt, f.institution, count(*) AS studies, avg(s.transfer_minutes) AS avg_transfer_minutes,
       avg(s.instances) AS avg_instances, max(s.transfer_minutes) AS max_transfer_minutes
FROM ({STUDY_TRANSFER_SUMMARY_SQL}) s JOIN ({TREE_STUDY_FACTS_SQL}) f ON f.study_uid = s.study_uid
GROUP BY 1, 2
"""

# Running total of tree-listed instances over studies in order of first log line.
RUNNING_INSTANCE_TOTAL_SQL = f"""
WITH fl AS (SELECT study_uid, arg_min(log_file, (log_file, line_no)) AS first_log_file,
                   arg_min(line_no, (log_file, line_no)) AS first_line_no
            FROM ({STORE_EVENTS_SQL}) e WHERE study_uid IS NOT NULL GROUP BY 1),
j AS (SELECT fl.*, f.ninstances FROM fl JOIN ({TREE_STUDY_FACTS_SQL}) f ON f.study_uid = fl.study_uid)
SELECT study_uid, first_log_file, first_line_no, ninstances,
       CAST(sum(ninstances) OVER (ORDER BY first_log_file, first_line_no
                                  ROWS UNBOUNDED PRECEDING) AS BIGINT) AS ninstances_running
FROM j
"""

# The study-to-accession key table reduced to each study's last listed accession.
LATEST_ACCESSION_PER_STUDY_SQL = """
SELECT study_uid, arg_max(accession_number, (key_file, row_no)) AS accession_number, count(*) AS rows
FROM (SELECT * FROM study_keys WHERE study_uid IS NOT NULL) GROUP BY study_uid
"""

# Studies the key export maps to two or more accessions.
KEY_CONFLICTS_SQL = """
SELECT study_uid, list_sort(list(DISTINCT accession_number) FILTER (WHERE accession_number IS NOT NULL)) AS accessions,
       arg_max(accession_number, (key_file, row_no)) AS final_accession
FROM study_keys WHERE study_uid IS NOT NULL GROUP BY study_uid
HAVING count(DISTINCT accession_number) >= 2
"""

# Received studies whose log, tree and key-export accessions disagree.
ACCESSION_MISMATCHES_SQL = f"""
WITH l AS (SELECT study_uid,
                  coalesce(list_sort(list(DISTINCT accession) FILTER (WHERE accession IS NOT NULL)), []) AS log_accessions
           FROM ({STORE_EVENTS_SQL}) e WHERE study_uid IS NOT NULL GROUP BY 1),
j AS (SELECT l.study_uid, l.log_accessions, f.accession AS tree_accession, k.accession_number AS key_accession
      FROM l LEFT JOIN ({TREE_STUDY_FACTS_SQL}) f ON f.study_uid = l.study_uid
      LEFT JOIN ({LATEST_ACCESSION_PER_STUDY_SQL}) k ON k.study_uid = l.study_uid)
SELECT * FROM j
WHERE len(list_distinct(list_filter(list_concat(log_accessions, [tree_accession, key_accession]), lambda x: x IS NOT NULL))) >= 2
"""

# Received studies without an archive folder or a tree file.
MISSING_ARTIFACTS_SQL = f"""
WITH s AS (SELECT study_uid, min(accession) AS accession FROM ({STORE_EVENTS_SQL}) e
           WHERE study_uid IS NOT NULL GROUP BY 1)
SELECT study_uid, 'dicom_folder' AS missing, accession FROM s
WHERE study_uid NOT IN (SELECT path FROM archive_files WHERE is_dir)
UNION ALL
SELECT study_uid, 'tree_file' AS missing, accession FROM s
WHERE study_uid || '.json' NOT IN (SELECT file_name FROM study_trees)
"""

# One listing of both folders with path parts.
FOLDER_INVENTORY_SQL = """
SELECT source, path, parts, CAST(len(parts) AS INTEGER) AS depth, parts[-1] AS name,
       CASE WHEN len(parts) > 1 THEN array_to_string(parts[1:len(parts) - 1], '/') ELSE '' END AS parent,
       is_dir, length, starts_with(parts[-1], '.') OR starts_with(parts[-1], '_') AS hidden
FROM (SELECT 'archive' AS source, path, string_split(path, '/') AS parts, is_dir, length FROM archive_files
      UNION ALL
      SELECT 'processed', path, string_split(path, '/'), is_dir, length FROM processed_files)
"""

# File bytes and counts below each study folder.
STUDY_FOLDER_SIZES_SQL = """
SELECT d.path AS study_dir, CAST(coalesce(sum(f.length), 0) AS BIGINT) AS bytes, count(f.path) AS files
FROM (SELECT path FROM archive_files WHERE is_dir AND NOT contains(path, '/')) d
LEFT JOIN (SELECT * FROM archive_files WHERE NOT is_dir) f ON starts_with(f.path, d.path || '/')
GROUP BY d.path
"""

# File count, size and first file of each series folder.
SERIES_FOLDER_SUMMARY_SQL = """
WITH s AS (SELECT path, split_part(path, '/', 1) AS study_dir, split_part(path, '/', 2) AS series_dir
           FROM archive_files WHERE is_dir AND len(string_split(path, '/')) = 2),
f AS (SELECT path, length, parts[1] || '/' || parts[2] AS sp
      FROM (SELECT *, string_split(path, '/') AS parts FROM archive_files WHERE NOT is_dir) WHERE len(parts) = 3)
SELECT s.study_dir, s.series_dir, count(f.path) AS files, coalesce(sum(f.length), 0) / 1e6 AS size_mb,
       min(f.path) AS first_file
FROM s LEFT JOIN f ON f.sp = s.path GROUP BY s.study_dir, s.series_dir
"""

# Each received study's first archive folder whose name starts with the study UID.
RESOLVE_STUDY_DIRS_SQL = f"""
WITH s AS (SELECT DISTINCT study_uid FROM ({STORE_EVENTS_SQL}) e WHERE study_uid IS NOT NULL)
SELECT s.study_uid, min(d.path) AS study_dir
FROM s LEFT JOIN (SELECT path FROM archive_files WHERE is_dir AND NOT contains(path, '/')) d
  ON starts_with(d.path, s.study_uid)
GROUP BY s.study_uid
"""

# Minutes from an accession's first received image to each series' push end.
END_TO_END_TURNAROUND_SQL = f"""
WITH f AS (SELECT accession, min(time) AS first_store_time FROM ({STORE_EVENTS_SQL}) e
           WHERE accession IS NOT NULL GROUP BY 1)
SELECT r.accession, r.series_no, f.first_store_time, r.push_stop,
       date_diff('microsecond', f.first_store_time, r.push_stop) / 6e7 AS turnaround_minutes
FROM ({AI_TIMING_REPORT_SQL}) r LEFT JOIN f ON f.accession = r.accession
"""

# Received accessions with no AI stage event.
UNPROCESSED_ACCESSIONS_SQL = f"""
SELECT accession, count(DISTINCT study_uid) AS studies, count(*) AS store_events, max(time) AS last_store_time
FROM ({STORE_EVENTS_SQL}) e
WHERE accession IS NOT NULL AND accession NOT IN (SELECT accession FROM ({AI_TIMING_REPORT_SQL}) r)
GROUP BY accession
"""

# Store events with tree facts, the running instance total and the study's archive file bytes.
ENRICHED_STORE_EVENTS_SQL = f"""
WITH f AS ({TREE_STUDY_FACTS_SQL}),
r AS ({RUNNING_INSTANCE_TOTAL_SQL}),
sz AS (SELECT split_part(path, '/', 1) AS study_uid, sum(length) AS size FROM archive_files
       WHERE NOT is_dir GROUP BY 1)
SELECT e.log_file, e.line_no, e.time, e.module, e.level, e.study_uid, e.series_uid, e.instance_uid,
       CASE WHEN f.study_uid IS NOT NULL THEN f.accession ELSE e.accession END AS accession,
       f.cpt, f.institution, f.ninstances, r.ninstances_running, CAST(coalesce(sz.size, 0) AS BIGINT) AS size
FROM ({STORE_EVENTS_SQL}) e
LEFT JOIN f ON f.study_uid = e.study_uid
LEFT JOIN r ON r.study_uid = e.study_uid
LEFT JOIN sz ON sz.study_uid = e.study_uid
"""

# The study-to-accession dimension after all key export files are applied.
STUDY_KEY_UPSERT_SQL = f"""
SELECT study_uid, accession_number FROM ({LATEST_ACCESSION_PER_STUDY_SQL}) k
"""

# Hourly store events, studies and instance triples per receiver node.
RECEIVER_NODE_LOAD_SQL = f"""
SELECT regexp_extract(log_file, '_([^_]+?)(\\.log)?$', 1) AS node, date_trunc('hour', time) AS hour,
       count(*) AS store_events, count(DISTINCT study_uid) AS studies,
       count(DISTINCT CASE WHEN study_uid IS NOT NULL AND series_uid IS NOT NULL AND instance_uid IS NOT NULL
                           THEN (study_uid, series_uid, instance_uid) END) AS instances
FROM ({STORE_EVENTS_SQL}) e GROUP BY 1, 2
"""

# Study trees with later exports in place of the files of the same name.
_CURRENT_TREES = """
SELECT file_name, doc FROM tree_updates
UNION ALL
SELECT file_name, doc FROM study_trees WHERE file_name NOT IN (SELECT file_name FROM tree_updates WHERE file_name IS NOT NULL)
"""

# Series of received studies on one side only of the receiver logs and the latest trees.
RECEIVER_TREE_SERIES_DIFF_SQL = f"""
WITH current_trees AS ({_CURRENT_TREES}),
entries AS (SELECT substr(file_name, 1, length(file_name) - 5) AS study_uid, entry_no, st
            FROM ({_ENTRIES.replace("FROM study_trees", "FROM current_trees")}) e
            WHERE file_name = json_extract_string(st, '$.StudyInstanceUID.Value[0]') || '.json'),
last AS (SELECT study_uid, arg_max(st, entry_no) AS st FROM entries GROUP BY 1),
ev AS (SELECT DISTINCT study_uid, series_uid FROM ({STORE_EVENTS_SQL}) s WHERE study_uid IN (SELECT study_uid FROM last)),
listed AS (SELECT DISTINCT study_uid, unnest(json_extract_string(st, '$.SeriesList[*].SeriesInstanceUID.Value[0]')) AS series_uid
           FROM last WHERE study_uid IN (SELECT study_uid FROM ev))
SELECT study_uid, series_uid, 'logs_only' AS side
FROM (SELECT * FROM ev WHERE series_uid IS NOT NULL EXCEPT SELECT * FROM listed)
UNION ALL
SELECT study_uid, series_uid, 'tree_only' AS side
FROM (SELECT * FROM listed WHERE series_uid IS NOT NULL EXCEPT SELECT * FROM ev)
"""

# White space removed from both ends of an accession; empty ones are missing.
_TRIMMED = r"nullif(regexp_replace({}, '^[ \t\n\r\f\v]+|[ \t\n\r\f\v]+$', '', 'g'), '')"

# One accession for every received study: tree first, then log, then key export.
ACCESSION_PER_STUDY_SQL = f"""
WITH l AS (SELECT study_uid, min({_TRIMMED.format('accession')}) AS log FROM ({STORE_EVENTS_SQL}) e
           WHERE study_uid IS NOT NULL GROUP BY 1),
j AS (SELECT l.study_uid, l.log, {_TRIMMED.format('f.accession')} AS tree, {_TRIMMED.format('k.accession_number')} AS key
      FROM l LEFT JOIN ({TREE_STUDY_FACTS_SQL}) f ON f.study_uid = l.study_uid
      LEFT JOIN ({LATEST_ACCESSION_PER_STUDY_SQL}) k ON k.study_uid = l.study_uid)
SELECT study_uid, coalesce(tree, log, key) AS accession,
       CASE WHEN tree IS NOT NULL THEN 'tree' WHEN log IS NOT NULL THEN 'log' WHEN key IS NOT NULL THEN 'key' END AS source
FROM j
"""

# How far each order got.  The view stats_rows holds the parsed rows of the statistics files.
ORDER_STATUS_SQL = f"""
WITH a AS (SELECT * FROM ({ACCESSION_PER_STUDY_SQL}) s WHERE accession IS NOT NULL),
o AS (SELECT a.accession, count(DISTINCT a.study_uid) AS studies, min(e.time) AS first_store_time, max(e.time) AS last_store_time
      FROM a JOIN ({STORE_EVENTS_SQL}) e ON e.study_uid = a.study_uid GROUP BY 1),
d AS (SELECT a.accession, count(r.study_dir) AS archived_studies
      FROM a JOIN ({RESOLVE_STUDY_DIRS_SQL}) r ON r.study_uid = a.study_uid GROUP BY 1),
t AS (SELECT accession, count(*) AS ai_series, count(pipeline_end) AS ai_ended, count(push_stop) AS ai_pushed
      FROM ({AI_TIMING_REPORT_SQL}) x GROUP BY 1),
n AS (SELECT split_part(source_path, '/', 1) AS accession, count(*) AS result_rows FROM stats_rows GROUP BY 1),
c AS (SELECT o.*, d.archived_studies, coalesce(ai_series, 0) AS ai_series, coalesce(ai_ended, 0) AS ai_ended,
             coalesce(ai_pushed, 0) AS ai_pushed, coalesce(result_rows, 0) AS result_rows
      FROM o JOIN d USING (accession) LEFT JOIN t USING (accession) LEFT JOIN n USING (accession))
SELECT *, CASE WHEN ai_series = 0 THEN 'not_processed' WHEN ai_ended < ai_series THEN 'not_ended'
               WHEN ai_pushed < ai_series THEN 'not_pushed' WHEN result_rows = 0 THEN 'no_results' ELSE 'complete' END AS status
FROM c
"""

# Measurements with their study and series.  The views stats_rows and study_pairs hold the parsed
# rows of the statistics files and the studies named by per-series logs.
DESCRIBED_RESULTS_SQL = f"""
WITH p AS (SELECT regexp_extract(path, '^([^/]*/[^/]*)/[^/]*$', 1) AS dir, arg_min(study_uid, line_no) AS study_uid
           FROM study_pairs WHERE regexp_full_match(path, '[^/]*/[^/]*/[^/]*') GROUP BY 1),
last AS (SELECT file_name, max(entry_no) AS entry_no FROM ({_ENTRIES}) e
         WHERE json_extract_string(st, '$.StudyInstanceUID.Value[0]') || '.json' = file_name GROUP BY 1),
s AS (SELECT file_name, json_extract_string(sr, '$.SeriesNumber.Value[0]') AS no,
             json_extract_string(sr, '$.SeriesInstanceUID.Value[0]') AS series_uid,
             json_extract_string(sr, '$.SeriesDescription.Value[0]') AS series_description
      FROM ({_SERIES}) x JOIN last USING (file_name, entry_no)
      QUALIFY row_number() OVER (PARTITION BY file_name, no ORDER BY series_pos DESC) = 1),
t AS (SELECT study_uid, min(time) AS first_store_time FROM ({STORE_EVENTS_SQL}) e GROUP BY 1)
SELECT r.source_path, r.row_no, r.accession, r.label, r.volume_ml, r.mean_hu, p.study_uid, s.series_uid, s.series_description,
       f.cpt, f.institution, t.first_store_time
FROM stats_rows r
LEFT JOIN p ON p.dir = split_part(r.source_path, '/', 1) || '/' || split_part(r.source_path, '/', 2)
LEFT JOIN ({TREE_STUDY_FACTS_SQL}) f ON f.study_uid = p.study_uid
LEFT JOIN s ON s.file_name = p.study_uid || '.json' AND s.no = split_part(r.source_path, '/', 2)
LEFT JOIN t ON t.study_uid = p.study_uid
"""
