"""DuckDB SQL equivalents of the queries in `requests`."""

from ridegauge.plans.common_sql import (
    ATTEMPT_COUNTS,
    USABLE,
    hour_of,
    located,
    metres,
    night_of,
)

_SPANS = f"""{USABLE}, spans AS (
    SELECT request_id, min(computed_at) AS first_at, max(computed_at) AS last_at,
           min(computed_at) FILTER (is_match) AS matched_at,
           first(place ORDER BY computed_at, place) AS first_place,
           first(place ORDER BY computed_at DESC, place) AS last_place
    FROM (SELECT *, {{longitude: request_longitude, latitude: request_latitude}} AS place FROM usable)
    GROUP BY ALL)"""

REQUEST_OUTCOMES = f"""
WITH {USABLE}
SELECT request_id, min(computed_at) AS first_at, max(computed_at) AS last_at,
       count(DISTINCT computed_at) AS n_ticks, count(DISTINCT driver_id) AS n_drivers,
       min(computed_at) FILTER (is_match) AS matched_at,
       first(driver_id ORDER BY computed_at, driver_id) FILTER (is_match) AS driver_id,
       matched_at - first_at AS wait_seconds
FROM usable GROUP BY request_id"""

WAIT_TIME_PERCENTILES = f"""
WITH {_SPANS},
origins AS (SELECT first_place.*, {night_of("first_at")} AS night, matched_at - first_at AS wait FROM spans),
sorted AS (
    SELECT zone_name, night, count(*) AS n_requests, count(wait) AS n_matched,
           list(wait ORDER BY wait NULLS LAST) AS waits
    FROM ({located("origins")}) GROUP BY ALL)
SELECT * EXCLUDE (waits), waits[(50 * n_matched + 99) // 100] AS p50, waits[(90 * n_matched + 99) // 100] AS p90,
       waits[(99 * n_matched + 99) // 100] AS p99
FROM sorted"""

REQUEST_SURVIVAL_CURVE = f"""
WITH {_SPANS},
endings AS (
    SELECT {hour_of("first_at")} AS utc_hour, coalesce(matched_at, last_at) - first_at AS wait_seconds,
           count(matched_at) AS n_matched, count(*) - count(matched_at) AS n_given_up
    FROM spans GROUP BY ALL),
at_risk AS (
    SELECT utc_hour, wait_seconds,
           sum(n_matched + n_given_up) OVER (PARTITION BY utc_hour ORDER BY wait_seconds DESC)::BIGINT AS n_waiting,
           n_matched, n_given_up
    FROM endings)
SELECT *, product(1 - n_matched / n_waiting) OVER (PARTITION BY utc_hour ORDER BY wait_seconds) AS still_unmatched
FROM at_risk"""

PICKUP_DISTANCE_PROFILE = f"""
WITH {USABLE},
measured AS (
    SELECT *, floor({metres("request_", "driver_")})::BIGINT AS metres,
           rank() OVER (PARTITION BY matching_id, computed_at, request_id ORDER BY metres) = 1 AS is_nearest
    FROM usable)
SELECT least(metres // 250 * 250, 5000) AS band_start, is_nearest, {ATTEMPT_COUNTS} FROM measured GROUP BY ALL"""

MISSED_NEARBY_SUPPLY = f"""
WITH {_SPANS},
given_up AS (SELECT request_id, last_at, last_place.* FROM spans WHERE matched_at IS NULL),
free AS (
    SELECT DISTINCT driver_id, computed_at, driver_longitude, driver_latitude FROM usable
    QUALIFY NOT bool_or(is_match) OVER (PARTITION BY driver_id, computed_at)),
nearby AS (
    SELECT request_id, driver_id, {metres("", "driver_")} AS metres
    FROM given_up JOIN free ON computed_at BETWEEN last_at - 60 AND last_at + 60
    WHERE metres <= 500)
SELECT request_id, last_at, count(DISTINCT driver_id) AS n_drivers, min(metres) AS nearest_metres
FROM given_up LEFT JOIN nearby USING (request_id) GROUP BY ALL"""

UNSERVED_HOTSPOTS = f"""
WITH RECURSIVE {_SPANS},
unserved AS (SELECT request_id, {night_of("first_at")} AS night, first_place.* FROM spans WHERE matched_at IS NULL),
neighbours AS (
    SELECT a.request_id, b.request_id AS other
    FROM unserved a JOIN unserved b USING (night) WHERE {metres("a.", "b.")} <= 400),
cores AS (SELECT request_id FROM neighbours GROUP BY ALL HAVING count(*) >= 3),
reaches AS (
    SELECT request_id AS core, request_id AS reached FROM cores
    UNION
    SELECT core, other FROM reaches JOIN neighbours ON request_id = reached WHERE other IN (FROM cores)),
names AS (SELECT core AS other, min(reached) AS name FROM reaches GROUP BY ALL),
assigned AS (SELECT request_id, min(name) AS hotspot FROM neighbours JOIN names USING (other) GROUP BY ALL)
SELECT request_id, night,
       CASE WHEN request_id IN (FROM cores) THEN 'core' WHEN hotspot IS NULL THEN 'noise' ELSE 'border' END AS role,
       hotspot
FROM unserved LEFT JOIN assigned USING (request_id)"""
