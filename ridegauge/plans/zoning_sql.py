"""DuckDB SQL equivalents of the queries in `zoning` that can be expressed in SQL."""

from ridegauge.plans.common_sql import (
    ATTEMPT_COUNTS,
    DRAFT_POLYGONS,
    PICKUPS,
    POINTS,
    ZONE_POLYGONS,
    select_covering_keys,
    select_edges,
)

UNCOVERED_DEMAND = f"""
WITH {PICKUPS},
outside AS (SELECT * FROM pickups ANTI JOIN ({select_covering_keys("pickups", ZONE_POLYGONS)}) USING (longitude, latitude)),
offsets AS (
    SELECT *, x2 - x1 AS dx, y2 - y1 AS dy, longitude - x1 AS px, latitude - y1 AS py,
           least(1, greatest(0, (px * dx + py * dy) / nullif(dx * dx + dy * dy, 0))) AS along
    FROM outside LEFT JOIN ({select_edges(ZONE_POLYGONS, "zone_name")}) ON true),
distances AS (
    SELECT *, sqrt(pow(px - along * dx, 2) + pow(py - along * dy, 2)) AS distance,
           min(distance) OVER (PARTITION BY longitude, latitude) AS distance_deg
    FROM offsets)
SELECT request_id, longitude, latitude, is_match AS served,
       min(zone_name) FILTER (distance <= distance_deg + 1e-9) AS nearest_zone, distance_deg
FROM distances GROUP BY ALL"""

CROSS_ZONE_MATCHES = f"""
WITH {POINTS},
covered AS ({select_covering_keys("points", ZONE_POLYGONS)}),
rates AS (
    SELECT r.zone_name AS request_zone, d.zone_name AS driver_zone, {ATTEMPT_COUNTS}
    FROM usable
    LEFT JOIN covered r ON r.longitude = request_longitude AND r.latitude = request_latitude
    LEFT JOIN covered d ON d.longitude = driver_longitude AND d.latitude = driver_latitude
    GROUP BY ALL)
SELECT *, matched / nullif(sum(matched) OVER (PARTITION BY request_zone), 0) AS supply_share FROM rates"""

REZONING_CROSSWALK = f"""
WITH {PICKUPS},
in_current AS (
    SELECT *, count(*) OVER (PARTITION BY zone_name) AS zone_pickups
    FROM pickups LEFT JOIN ({select_covering_keys("pickups", ZONE_POLYGONS)}) USING (longitude, latitude))
SELECT in_current.zone_name, draft.zone_name AS draft_name, count(*) AS n_pickups, count(*) / max(zone_pickups) AS share
FROM in_current LEFT JOIN ({select_covering_keys("pickups", DRAFT_POLYGONS)}) draft USING (longitude, latitude)
GROUP BY ALL"""
