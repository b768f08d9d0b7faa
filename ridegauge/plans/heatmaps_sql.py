"""DuckDB reference SQL for the queries in `heatmaps`."""

from ridegauge.plans.common_sql import (
    ATTEMPT_COUNTS,
    ENTITY_COUNTS,
    PICKUPS,
    POINTS,
    cell,
)

HEATMAP_SQUARE = f"""
WITH {POINTS},
rates AS (SELECT side, {cell(128)}, period_start, {ENTITY_COUNTS} FROM points GROUP BY ALL)
SELECT cell_x, cell_y, period_start,
       coalesce(max(total) FILTER (side = 'request'), 0) AS n_requests,
       max(rate) FILTER (side = 'request') AS request_rate,
       coalesce(max(total) FILTER (side = 'driver'), 0) AS n_drivers,
       max(rate) FILTER (side = 'driver') AS driver_rate
FROM rates GROUP BY ALL"""

HEATMAP_HEX = f"""
WITH {POINTS},
near_rows AS (
    SELECT *, floor(latitude / 0.0075)::BIGINT + unnest([-1, 0, 1, 2]) AS hex_r
    FROM (SELECT DISTINCT longitude, latitude FROM points)),
near_hexagons AS (
    SELECT *, floor(longitude / (0.005 * sqrt(3)) - hex_r / 2)::BIGINT + unnest([-1, 0, 1, 2]) AS hex_q FROM near_rows),
nearest AS (
    SELECT * FROM near_hexagons
    QUALIFY 1 = row_number() OVER (
        PARTITION BY longitude, latitude
        ORDER BY pow(longitude - 0.005 * sqrt(3) * (hex_q + hex_r / 2), 2) + pow(latitude - 0.0075e0 * hex_r, 2),
                 hex_r, hex_q))
SELECT side, hex_q, hex_r, period_start, {ENTITY_COUNTS}
FROM points JOIN nearest USING (longitude, latitude) GROUP BY ALL"""

HEATMAP_PYRAMID = f"""
WITH {POINTS}
SELECT side, night, zoom, {cell("pow(2, zoom)")}, {ATTEMPT_COUNTS}
FROM (SELECT *, unnest(range(5, 11))::INT AS zoom FROM points) GROUP BY ALL"""

HEATMAP_NEIGHBOUR_BLEND = f"""
WITH {POINTS},
rates AS (SELECT side, night, {cell(128)}, {ENTITY_COUNTS} FROM points GROUP BY ALL),
shares AS (
    SELECT *, [4, 2, 1][abs(dx) + abs(dy) + 1] AS weight
    FROM (SELECT *, unnest([-1, 0, 1]) AS dy FROM (SELECT *, unnest([-1, 0, 1]) AS dx FROM rates)))
SELECT side, night, cell_x + dx AS cell_x, cell_y + dy AS cell_y,
       sum(if(weight = 4, total, 0))::BIGINT AS own_total,
       sum(weight * matched)::BIGINT AS weighted_matched, sum(weight * total)::BIGINT AS weighted_total,
       sum(weight * matched) / sum(weight * total) AS rate
FROM shares GROUP BY ALL"""

ADAPTIVE_CELLS = f"""
WITH {PICKUPS},
placed AS (SELECT *, {cell("pow(2, zoom)")} FROM (SELECT *, unnest(range(15))::INT AS zoom FROM pickups)),
small_enough AS (SELECT * FROM placed QUALIFY count(*) OVER (PARTITION BY zoom, cell_x, cell_y) <= 50 OR zoom = 14),
leaves AS (SELECT * FROM small_enough QUALIFY zoom = min(zoom) OVER (PARTITION BY request_id, longitude, latitude))
SELECT zoom, cell_x, cell_y, {ATTEMPT_COUNTS} FROM leaves GROUP BY ALL"""

SHORTAGE_REGIONS = f"""
WITH RECURSIVE {POINTS},
short AS (
    SELECT * FROM (SELECT night, {cell(128)}, {ENTITY_COUNTS} FROM points WHERE side = 'request' GROUP BY ALL)
    WHERE 3 * matched < 2 * total),
reaches AS (
    SELECT night, cell_x, cell_y, cell_x AS x, cell_y AS y FROM short
    UNION
    SELECT r.night, r.cell_x, r.cell_y, s.cell_x, s.cell_y
    FROM reaches r JOIN short s ON s.night = r.night AND abs(s.cell_x - r.x) <= 1 AND abs(s.cell_y - r.y) <= 1),
regions AS (SELECT night, cell_x, cell_y, min([x, y]) AS corner FROM reaches GROUP BY ALL)
SELECT night, corner[1] AS cell_x, corner[2] AS cell_y, count(*) AS n_cells,
       sum(matched)::BIGINT AS matched, sum(total)::BIGINT AS total
FROM short JOIN regions USING (night, cell_x, cell_y) GROUP BY night, corner"""
