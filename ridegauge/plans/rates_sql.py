"""DuckDB SQL equivalents of the queries in `rates`."""

from ridegauge.plans.common_sql import (
    ATTEMPT_COUNTS,
    DRAFT_POLYGONS,
    ENTITY_COUNTS,
    LOCATED,
    POINTS,
    USABLE,
    select_covering_keys,
    hour_of,
)

ATTEMPT_POINTS = f"""
WITH {POINTS}
SELECT matching_id, side, entity_id, longitude, latitude, is_match::INT AS match_flag, computed_at FROM points"""

ZONE_JOIN = f"""
WITH {LOCATED}
SELECT matching_id, request_id, driver_id, computed_at, is_match, side, zone_name FROM located"""

ZONE_TICK_RATES = f"""
WITH {LOCATED}
SELECT side, zone_name, computed_at, {ATTEMPT_COUNTS} FROM located GROUP BY ALL"""

REQUEST_MATCH_RATE = (
    f"SELECT * EXCLUDE (side) FROM ({ZONE_TICK_RATES}) WHERE side = 'request'"
)

DRIVER_MATCH_RATE = (
    f"SELECT * EXCLUDE (side) FROM ({ZONE_TICK_RATES}) WHERE side = 'driver'"
)

FINE_ZONE_RATES = f"""
WITH {POINTS}
SELECT side, zone_name, night, {ATTEMPT_COUNTS}
FROM points JOIN ({select_covering_keys("points", DRAFT_POLYGONS)}) USING (longitude, latitude)
GROUP BY ALL"""

RATES_5MIN = f"""
WITH {LOCATED}
SELECT side, zone_name, period_start, count(DISTINCT computed_at) AS n_ticks, {ATTEMPT_COUNTS}
FROM located GROUP BY ALL"""

ENTITY_MATCH_RATE = f"""
WITH {LOCATED}
SELECT side, zone_name, period_start, {ENTITY_COUNTS} FROM located GROUP BY ALL"""

RATE_ROLLUP = f"""
WITH {LOCATED}
SELECT side,
       CASE grouping(zone_name, night, utc_hour)
            WHEN 0 THEN 'zone_night_hour' WHEN 1 THEN 'zone_night' WHEN 3 THEN 'zone' WHEN 5 THEN 'night' ELSE 'all'
       END AS grain,
       zone_name, night, utc_hour, {ENTITY_COUNTS}
FROM (SELECT *, {hour_of("computed_at")} AS utc_hour FROM located)
GROUP BY side, GROUPING SETS ((zone_name, night, utc_hour), (zone_name, night), (zone_name), (night), ())"""

NIGHT_SERIES = f"""
WITH {USABLE},
so_far AS (
    SELECT period.*, usable.period_start = period.period_start AS is_now, request_id, driver_id, is_match
    FROM (SELECT DISTINCT night, period_start FROM usable) period
    JOIN usable ON usable.night = period.night AND usable.period_start <= period.period_start
    GROUP BY ALL)
SELECT night, period_start,
       count(DISTINCT request_id) FILTER (is_now) AS n_requests,
       count(DISTINCT request_id) FILTER (is_now AND is_match) / n_requests AS request_rate,
       count(DISTINCT driver_id) FILTER (is_now) AS n_drivers,
       count(DISTINCT driver_id) FILTER (is_now AND is_match) / n_drivers AS driver_rate,
       count(DISTINCT request_id) FILTER (is_match) / count(DISTINCT request_id) AS request_rate_so_far,
       count(DISTINCT driver_id) FILTER (is_match) / count(DISTINCT driver_id) AS driver_rate_so_far
FROM so_far GROUP BY night, period_start"""

GAP_FILLED_SERIES = f"""
WITH {LOCATED},
rates AS (SELECT side, zone_name, night, period_start, {ATTEMPT_COUNTS} FROM located GROUP BY ALL),
periods AS (
    SELECT side, zone_name, night, unnest(generate_series(min(period_start), max(period_start), 300)) AS period_start
    FROM rates GROUP BY side, zone_name, night)
SELECT periods.*, if(rates.period_start = periods.period_start, total, 0) AS total, rate,
       (periods.period_start - rates.period_start) // 300 AS periods_stale
FROM periods ASOF JOIN rates
  ON periods.side = rates.side AND periods.zone_name = rates.zone_name AND periods.period_start >= rates.period_start"""

WORST_ZONES_PER_NIGHT = f"""
WITH {LOCATED},
rates AS (SELECT night, zone_name, {ENTITY_COUNTS} FROM located WHERE side = 'request' GROUP BY ALL)
SELECT a.night, row_number() OVER (PARTITION BY a.night ORDER BY a.rate, a.total DESC, a.zone_name)::INT AS place,
       a.zone_name, a.matched, a.total, a.rate, b.rate AS previous_rate
FROM rates a LEFT JOIN rates b ON a.zone_name = b.zone_name AND b.night = a.night - 1
WHERE a.total >= 5
QUALIFY place <= 5"""

SHORTAGE_EPISODES = f"""
WITH short AS (
    SELECT *, period_start - 300 IS DISTINCT FROM lag(period_start) OVER zone AS opens
    FROM ({ENTITY_MATCH_RATE}) WHERE side = 'request' AND rate < 0.5
    WINDOW zone AS (PARTITION BY zone_name ORDER BY period_start))
SELECT zone_name, min(period_start) AS start_at, max(period_start) + 300 AS end_at, count(*) AS n_periods,
       min(rate) AS min_rate, sum(total - matched)::BIGINT AS n_unmatched
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY zone_name ORDER BY period_start) AS episode FROM short)
GROUP BY zone_name, episode"""

SUPPLY_DEMAND_BALANCE = f"""
WITH {LOCATED},
fates AS (SELECT side, entity_id, period_start, NOT bool_or(is_match) AS left_over FROM points GROUP BY ALL)
SELECT zone_name, period_start,
       count(DISTINCT entity_id) FILTER (side = 'request') AS n_requests,
       count(DISTINCT entity_id) FILTER (side = 'driver') AS n_drivers,
       count(DISTINCT entity_id) FILTER (side = 'request' AND left_over) AS n_unserved,
       count(DISTINCT entity_id) FILTER (side = 'driver' AND left_over) AS n_idle,
       n_drivers / nullif(n_requests, 0) AS drivers_per_request
FROM located JOIN fates USING (side, entity_id, period_start)
GROUP BY zone_name, period_start"""
