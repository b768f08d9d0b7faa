"""DuckDB reference SQL for the queries in `fleet`."""

from ridegauge.plans.common_sql import (
    USABLE,
    ZONE_POLYGONS,
    cell,
    select_covering_keys,
    metres,
)

_SIGHTINGS = f"""{USABLE}, sightings AS (
    SELECT DISTINCT ON (driver_id, computed_at)
           driver_id, computed_at, driver_longitude AS longitude, driver_latitude AS latitude
    FROM usable ORDER BY driver_id, computed_at, longitude, latitude)"""

_MOVES = """moves AS (
    SELECT driver_id, lag(place) OVER track AS origin, place AS destination,
           computed_at - lag(computed_at) OVER track AS seconds
    FROM placed WINDOW track AS (PARTITION BY driver_id ORDER BY computed_at)
    QUALIFY seconds <= 1800 AND origin IS DISTINCT FROM destination)"""

DRIVER_ZONE_FLOWS = f"""
WITH {_SIGHTINGS},
placed AS (
    SELECT driver_id, computed_at, min(zone_name) AS place
    FROM sightings LEFT JOIN ({select_covering_keys("sightings", ZONE_POLYGONS)}) USING (longitude, latitude) GROUP BY ALL),
{_MOVES}
SELECT origin AS from_zone, destination AS to_zone, count(*) AS n_moves, count(DISTINCT driver_id) AS n_drivers,
       avg(seconds) AS mean_seconds
FROM moves GROUP BY ALL"""

DRIVER_FLOW_STEADY_STATE = f"""
WITH RECURSIVE {_SIGHTINGS},
placed AS (SELECT driver_id, computed_at, [cell_x, cell_y] AS place FROM (SELECT *, {cell(128)} FROM sightings)),
{_MOVES},
flows AS (SELECT origin, destination, count(*) AS n FROM moves GROUP BY ALL),
squares AS (
    SELECT place, sum(outward)::BIGINT AS moves_out, sum(inward)::BIGINT AS moves_in, count(*) OVER () AS n_squares
    FROM (SELECT origin AS place, n AS outward, 0 AS inward FROM flows UNION ALL SELECT destination, 0, n FROM flows)
    GROUP BY place),
walk AS (
    SELECT 0 AS step, *, 1 / n_squares AS share FROM squares
    UNION ALL
    SELECT step + 1, place, moves_out, moves_in, n_squares,
           coalesce(followed, 0) + (1 - sum(followed) OVER ()) / n_squares
    FROM walk
    LEFT JOIN (SELECT destination AS place, sum(0.85 * share * n / moves_out) AS followed
               FROM walk JOIN flows ON origin = place GROUP BY destination) USING (place)
    WHERE step < 200)
SELECT place[1] AS cell_x, place[2] AS cell_y, moves_out, moves_in, share FROM walk WHERE step = 200"""

DRIVER_RETENTION = f"""
WITH {USABLE},
active AS (SELECT driver_id, night, bool_or(is_match) AS is_match FROM usable GROUP BY ALL),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY first_night, first_matched) AS cohort_size
    FROM (SELECT driver_id, min(night) AS first_night, arg_min(is_match, night) AS first_matched
          FROM active GROUP BY ALL))
SELECT first_night, first_matched, night, cohort_size, count(*) AS n_active, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (driver_id) GROUP BY first_night, first_matched, night, cohort_size"""

DRIVER_MATCH_CONCENTRATION = f"""
WITH {USABLE},
counts AS (SELECT night, driver_id, count(DISTINCT request_id) FILTER (is_match) AS rides FROM usable GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY night ORDER BY rides DESC)
              <= ceil(count(*) OVER (PARTITION BY night) / 10) AS is_top
    FROM counts),
spreads AS (SELECT night, sum(abs(a.rides - b.rides)) AS spread FROM counts a JOIN counts b USING (night) GROUP BY ALL)
SELECT night, count(*) AS n_drivers, count(*) FILTER (rides = 0) AS n_without, sum(rides)::BIGINT AS n_rides,
       sum(rides) FILTER (is_top) / nullif(n_rides, 0) AS top_tenth_share,
       max(spread) / nullif(2 * n_drivers * n_rides, 0) AS gini
FROM ranked JOIN spreads USING (night) GROUP BY night"""

DRIVER_POSITION_JUMPS = f"""
WITH {USABLE},
steps AS (
    SELECT *, lag(driver_longitude) OVER track AS last_longitude, lag(driver_latitude) OVER track AS last_latitude,
           computed_at - lag(computed_at) OVER track AS seconds
    FROM (SELECT DISTINCT driver_id, computed_at, driver_longitude, driver_latitude FROM usable)
    WINDOW track AS (PARTITION BY driver_id ORDER BY computed_at, driver_longitude, driver_latitude))
SELECT driver_id, count(*) AS n_sightings, count(*) FILTER (is_jump) AS n_jumps,
       min(computed_at) FILTER (is_jump) AS first_jump_at, max(metres) FILTER (is_jump) AS max_metres
FROM (SELECT *, {metres("last_", "driver_")} AS metres, metres > 100 + 50 * seconds AS is_jump FROM steps)
GROUP BY driver_id HAVING n_jumps > 0"""
