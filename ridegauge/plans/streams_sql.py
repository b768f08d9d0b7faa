"""DuckDB SQL equivalents of the queries in `streams` after all available input is processed."""

from ridegauge.plans.common_sql import (
    ATTEMPT_COUNTS,
    ENTITY_COUNTS,
    LOCATED,
    POINTS,
    RECORDS,
    USABLE,
    ZONE_POLYGONS,
    cell,
    select_covering_keys,
    select_decoded_lines,
    floor_to,
    located,
    newest,
    select_points,
)
from ridegauge.plans.lookups_sql import CALLS, PROBES, SCORES

AGGREGATE_TOPIC_BATCHES = f"""
WITH {RECORDS},
valid AS (SELECT * FROM ({select_decoded_lines("records", "payload")}) WHERE reason IS NULL),
points AS ({select_points("valid")})
SELECT {floor_to("floor(epoch(appended_at))::BIGINT", 60)} AS batch_start,
       side, zone_name, computed_at, {ATTEMPT_COUNTS}
FROM ({located("points")}) GROUP BY ALL"""

STREAM_SLIDING_RATES = f"""
WITH {LOCATED}
SELECT side, zone_name, window_start, {ENTITY_COUNTS}
FROM (SELECT *, period_start - unnest([0, 300, 600]) AS window_start FROM located) GROUP BY ALL"""

STREAM_UNSERVED_ALERTS = f"""
WITH {USABLE},
spans AS (
    SELECT request_id, min(computed_at) AS first_at, min(computed_at) FILTER (is_match) AS matched_at
    FROM usable GROUP BY ALL)
SELECT request_id, first_at, min(computed_at) AS alert_at, matched_at,
       if(matched_at IS NULL, 'open', 'closed') AS status
FROM usable JOIN spans USING (request_id)
WHERE computed_at >= first_at + 60 AND (matched_at IS NULL OR computed_at < matched_at)
GROUP BY ALL"""

STREAM_DRIVER_SESSIONS = f"""
WITH {USABLE},
ticks AS (
    SELECT driver_id, computed_at, bool_or(is_match) AS is_match,
           computed_at - lag(computed_at) OVER (PARTITION BY driver_id ORDER BY computed_at) AS away
    FROM usable GROUP BY driver_id, computed_at)
SELECT driver_id, min(computed_at) AS start_at, max(computed_at) AS end_at, count(*) AS n_ticks,
       count(*) FILTER (is_match) AS n_matched_ticks
FROM (SELECT *, count(*) FILTER (away > 300) OVER (PARTITION BY driver_id ORDER BY computed_at) AS session_no
      FROM ticks)
GROUP BY driver_id, session_no"""

STREAM_DRIVER_POSITIONS = f"""
WITH {USABLE},
latest AS (
    SELECT driver_id, computed_at AS last_at, driver_longitude AS longitude, driver_latitude AS latitude,
           bool_or(is_match) OVER (PARTITION BY driver_id, computed_at) AS is_matched
    FROM usable
    QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY computed_at DESC, longitude, latitude) = 1)
SELECT latest.*, min(zone_name) AS zone_name
FROM latest LEFT JOIN ({select_covering_keys("latest", ZONE_POLYGONS)}) USING (longitude, latitude) GROUP BY ALL"""

STREAM_LOOKUP_OUTCOMES = f"""
WITH {PROBES}, {POINTS},
followed AS (
    SELECT probe_id, {ATTEMPT_COUNTS}
    FROM (SELECT *, {cell(128)} FROM asked WHERE isfinite(longitude) AND isfinite(latitude))
    JOIN (SELECT side, {cell(128)}, computed_at, is_match FROM points) USING (side, cell_x, cell_y)
    WHERE computed_at > as_of AND computed_at - 300 <= as_of GROUP BY ALL)
SELECT probe_id, coalesce(matched, 0) AS matched, coalesce(total, 0) AS total, rate
FROM asked LEFT JOIN followed USING (probe_id)"""

STREAM_LOOKUP_REPLIES = f"""
WITH {CALLS},
candidates AS (
    SELECT * FROM ({located("asked")})
    JOIN (SELECT call_id AS probe_id, called_at FROM lookup_calls) USING (probe_id)
    JOIN ({AGGREGATE_TOPIC_BATCHES}) USING (side, zone_name)
    WHERE (batch_start + 60) * 1000000 <= epoch_us(called_at)),
used AS ({newest("candidates", "zone_name, batch_start")}),
{SCORES}
SELECT probe_id AS call_id, n_rates, result FROM scores"""
