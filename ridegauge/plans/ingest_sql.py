"""DuckDB SQL equivalents of the queries in `ingest`."""

from ridegauge.plans.common_sql import (
    DRAFT_POLYGONS,
    FILE_LINES,
    RECORDS,
    ZONE_LINES,
    select_decoded_lines,
)

SCAN_CSV_FILES = f"WITH {FILE_LINES} SELECT * FROM lines"

SCAN_FIRST_FILES = f"""
WITH {FILE_LINES}
SELECT object_key, file_no, line_no, line_text
FROM lines
JOIN (SELECT object_key, row_number() OVER (ORDER BY object_key)::INT AS file_no FROM files) USING (object_key)
WHERE file_no <= 50"""

STRICT_FILE_LOAD = f"""
WITH {FILE_LINES}
SELECT object_key, count(line_no) AS n_lines, count(reason) AS n_bad,
       min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line, if(n_bad = 0, n_lines, 0) AS n_loaded
FROM files LEFT JOIN ({select_decoded_lines("lines", "line_text")}) USING (object_key) GROUP BY object_key"""

DECODE_ATTEMPTS = f"""
WITH {RECORDS}
SELECT * EXCLUDE (topic_name, appended_at, payload, reason)
FROM ({select_decoded_lines("records", "payload")}) WHERE reason IS NULL"""

DECODE_REJECTS = f"""
WITH {RECORDS}
SELECT partition_id, record_offset, payload, reason FROM ({select_decoded_lines("records", "payload")}) WHERE reason IS NOT NULL"""

LOAD_ZONE_FILE = f"""
WITH accepted AS (
    SELECT *, [v[1] FOR v IN flatten(rings)] AS xs, [v[2] FOR v IN flatten(rings)] AS ys,
           count(*) OVER (PARTITION BY zone_name) AS n_same_name
    FROM {DRAFT_POLYGONS})
SELECT line_no,
       CASE WHEN line.zone_name IS NULL THEN 'no_name' WHEN rings IS NULL THEN 'bad_polygon' ELSE 'ok' END AS status,
       accepted.zone_name, len(rings)::INT AS n_rings, len(xs)::INT AS n_vertices,
       list_min(xs) AS xmin, list_max(xs) AS xmax, list_min(ys) AS ymin, list_max(ys) AS ymax, n_same_name
FROM {ZONE_LINES} line LEFT JOIN accepted USING (line_no)"""

RECONCILE_FILES_WITH_TOPIC = f"""
WITH {FILE_LINES}, {RECORDS},
valid AS (SELECT DISTINCT object_key, line_text FROM ({select_decoded_lines("lines", "line_text")}) WHERE reason IS NULL),
found AS (
    SELECT object_key, line_text, count(payload) AS n FROM valid LEFT JOIN records ON payload = line_text GROUP BY ALL)
SELECT object_key, count(*) AS n_lines, count(*) FILTER (n = 0) AS n_missing, count(*) FILTER (n > 1) AS n_multiple,
       CASE WHEN min(n) > 0 THEN 'sent' WHEN max(n) = 0 THEN 'unsent' ELSE 'incomplete' END AS status
FROM found GROUP BY ALL"""

UNSENT_LINES = f"""
WITH {FILE_LINES}, {RECORDS},
written AS (
    SELECT line_text, min(object_key) AS object_key, count(*) AS n_written
    FROM ({select_decoded_lines("lines", "line_text")}) WHERE reason IS NULL GROUP BY line_text),
sent AS (SELECT payload AS line_text, count(*) AS n_sent FROM records GROUP BY ALL)
SELECT line_text, object_key, n_written - coalesce(n_sent, 0) AS n_missing
FROM written LEFT JOIN sent USING (line_text) WHERE n_missing > 0"""

TOPIC_OFFSET_AUDIT = """
WITH offsets AS (
    SELECT topic_name, partition_id, record_offset, count(*) AS n,
           record_offset - 1 - lag(record_offset, 1, record_offset - 1) OVER in_order AS skipped
    FROM topic_records GROUP BY topic_name, partition_id, record_offset
    WINDOW in_order AS (PARTITION BY topic_name, partition_id ORDER BY record_offset))
SELECT topic_name, partition_id, count(*) AS n_records, sum(n - 1)::BIGINT AS n_redelivered,
       min(record_offset) AS first_offset, max(record_offset) + 1 AS resume_offset,
       count(*) FILTER (skipped > 0) AS n_gaps, sum(skipped)::BIGINT AS n_missing, max(skipped) AS longest_gap
FROM offsets GROUP BY ALL"""
