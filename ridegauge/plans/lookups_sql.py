"""DuckDB SQL equivalents of the queries in `lookups`."""

from ridegauge.plans.common_sql import (
    ENTITY_COUNTS,
    POINTS,
    SMOOTHED_RATE,
    cell,
    select_covering_keys,
    newest,
)

PROBES = """asked AS (
    SELECT probe_id, side,
           coalesce(probe_point.longitude, 0) AS longitude, coalesce(probe_point.latitude, 0) AS latitude,
           coalesce(as_of, 0) AS as_of, coalesce(p, 0) AS p, coalesce(alpha, 0) AS alpha
    FROM probes WHERE probe_point IS NOT NULL)"""

_SHAPES = """shapes AS (
    SELECT *, row_number() OVER (ORDER BY rings) AS shape_no
    FROM (SELECT DISTINCT polygon.coordinates AS rings FROM rate_history)),
documents AS (
    SELECT doc_id, side, zone_name, computed_at, rate, shape_no
    FROM rate_history JOIN shapes ON rings = polygon.coordinates)"""

_CANDIDATES = f"""candidates AS (
    SELECT * FROM asked
    JOIN ({select_covering_keys("asked", "shapes", "shape_no")}) USING (longitude, latitude)
    JOIN documents USING (side, shape_no)),
used AS ({newest("candidates", "zone_name, doc_id")})"""

SCORES = f"""scores AS (
    SELECT probe_id, count(rate) AS n_rates, {SMOOTHED_RATE} AS result
    FROM (SELECT probe_id FROM asked) LEFT JOIN used USING (probe_id) GROUP BY ALL)"""

RATES_AS_OF = "SELECT doc_id, side, zone_name, computed_at, rate FROM rate_history WHERE computed_at <= 1745024400"

RATES_AT_POINT = f"""
WITH {_SHAPES}
SELECT doc_id, side, zone_name, computed_at, rate
FROM documents
JOIN ({select_covering_keys("(SELECT 0.041e0 AS longitude, -37.977e0 AS latitude)", "shapes", "shape_no")}) USING (shape_no)
WHERE computed_at <= 1745024400"""

LATEST_RATES = f"""
SELECT side, zone_name,
       row_number() OVER (PARTITION BY side, zone_name ORDER BY computed_at DESC, doc_id) - 1 AS recency,
       doc_id, computed_at, rate
FROM ({RATES_AS_OF}) QUALIFY recency < 3"""

_SINGLE_LOOKUP = f"""
SELECT count(*) AS n_rates, {SMOOTHED_RATE} AS result
FROM (SELECT *, 0.1e0 AS alpha,
             row_number() OVER (PARTITION BY side ORDER BY computed_at DESC, zone_name, doc_id) - 1 AS recency
      FROM ({RATES_AT_POINT}))
WHERE recency < 3"""

SMOOTHED_REQUEST_RATE = f"{_SINGLE_LOOKUP} AND side = 'request'"

SMOOTHED_DRIVER_RATE = f"{_SINGLE_LOOKUP} AND side = 'driver'"

SMOOTHED_HEATMAP = f"""
WITH {_SHAPES},
extents AS (
    SELECT [floor(v[1] * 512)::BIGINT FOR v IN flatten(rings)] AS xs,
           [floor(v[2] * 512)::BIGINT FOR v IN flatten(rings)] AS ys
    FROM shapes),
cells AS (
    SELECT DISTINCT cell_x, unnest(generate_series(list_min(ys), list_max(ys))) AS cell_y
    FROM (SELECT ys, unnest(generate_series(list_min(xs), list_max(xs))) AS cell_x FROM extents)),
centres AS (SELECT *, (cell_x + 0.5e0) / 512 AS longitude, (cell_y + 0.5e0) / 512 AS latitude FROM cells),
settings AS (SELECT *, 1745024400 AS as_of, 3 AS p, 0.1e0 AS alpha FROM documents),
candidates AS (
    SELECT * EXCLUDE (recency) FROM centres
    JOIN ({select_covering_keys("centres", "shapes", "shape_no")}) USING (longitude, latitude)
    JOIN ({newest("settings", "zone_name, doc_id", "side, shape_no")}) USING (shape_no))
SELECT side, cell_x, cell_y, count(*) AS n_rates, max(computed_at) AS newest_at, {SMOOTHED_RATE} AS result
FROM ({newest("candidates", "zone_name, doc_id", "side, cell_x, cell_y")}) GROUP BY ALL"""

SMOOTHED_PROBES = (
    f"WITH {PROBES}, {_SHAPES}, {_CANDIDATES}, {SCORES} SELECT * FROM scores"
)

PROBE_HISTORY = f"""
WITH {PROBES}, {_SHAPES}, {_CANDIDATES}
SELECT probe_id, recency, doc_id, zone_name, computed_at, rate, alpha * pow(1 - alpha, recency) AS weight FROM used"""

LOOKUP_STALENESS = f"""
WITH {PROBES}, {_SHAPES}, {_CANDIDATES},
ages AS (SELECT probe_id, as_of - computed_at AS age FROM used WHERE recency = 0),
bands AS (
    SELECT side,
           CASE WHEN age IS NULL THEN 'no_history' WHEN age < 300 THEN 'fresh' WHEN age < 3600 THEN 'hour'
                WHEN age < 86400 THEN 'day' ELSE 'older' END AS band,
           count(*) AS n_probes, max(age) AS max_age
    FROM asked LEFT JOIN ages USING (probe_id) GROUP BY ALL)
SELECT side, band, n_probes, n_probes / sum(n_probes) OVER (PARTITION BY side) AS share, max_age FROM bands"""

REPLAY_DISTORTION = f"""
WITH {PROBES}, {_SHAPES}, {_CANDIDATES}, {SCORES},
originals AS (
    SELECT * FROM candidates
    WHERE doc_id IN (SELECT min(doc_id) FROM rate_history GROUP BY side, zone_name, computed_at, rate, polygon)),
compacted AS (SELECT probe_id, {SMOOTHED_RATE} AS smoothed FROM ({newest("originals", "zone_name, doc_id")}) GROUP BY ALL)
SELECT probe_id, result, coalesce(smoothed, 0) AS compacted_result, result - compacted_result AS distortion
FROM scores LEFT JOIN compacted USING (probe_id)"""

SMOOTHED_BOTH_SIDES = f"""
WITH {PROBES}, {POINTS},
rates AS (SELECT side, {cell(128)}, period_start + 300 AS computed_at, {ENTITY_COUNTS} FROM points GROUP BY ALL),
candidates AS (
    SELECT *
    FROM (SELECT * EXCLUDE (side), {cell(128)} FROM asked WHERE isfinite(longitude) AND isfinite(latitude))
    JOIN rates USING (cell_x, cell_y)),
results AS (
    SELECT probe_id, side, {SMOOTHED_RATE} AS result FROM ({newest("candidates", "rate", "probe_id, side")}) GROUP BY ALL)
SELECT probe_id, coalesce(max(result) FILTER (results.side = 'request'), 0) AS request_result,
       coalesce(max(result) FILTER (results.side = 'driver'), 0) AS driver_result
FROM asked LEFT JOIN results USING (probe_id) GROUP BY ALL"""

DECODE_LOOKUP_CALLS = """
WITH objects AS (
    SELECT call_id, body_json::JSON AS body FROM lookup_calls
    WHERE CASE WHEN json_valid(body_json) THEN json_type(body_json) = 'OBJECT' END),
outer_members AS (
    SELECT call_id, lower(m.key) AS name, m.value, m.type AS kind,
           m.id = max(m.id) OVER (PARTITION BY call_id, lower(m.key)) AS wins, m.id AS member_no
    FROM objects, json_each(body) m
    WHERE name IN ('point', 'computeat', 'precision', 'smoothing')),
point_members AS (
    SELECT call_id, lower(m.key) AS name, m.value, m.type AS kind,
           point_wins AND m.id = max(m.id) OVER (PARTITION BY call_id, member_no, lower(m.key)), member_no
    FROM (SELECT call_id, member_no, wins AS point_wins, value AS point
          FROM outer_members WHERE name = 'point' AND kind = 'OBJECT'), json_each(point) m
    WHERE name IN ('longitude', 'latitude')),
members AS (
    SELECT *,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(value::VARCHAR AS BIGINT) END AS whole,
           CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(value::VARCHAR AS DOUBLE) END AS number,
           CASE WHEN wins THEN name END AS winner
    FROM (FROM outer_members UNION ALL FROM point_members) WHERE kind <> 'NULL'),
bodies AS (
    SELECT call_id, bool_or(winner = 'point') AS has_point,
           bool_or(CASE WHEN name = 'point' THEN kind <> 'OBJECT'
                        WHEN name IN ('computeat', 'precision') THEN whole IS NULL
                        ELSE NOT coalesce(isfinite(number), false) END) AS has_wrong_type,
           max(number) FILTER (winner = 'longitude') AS longitude, max(number) FILTER (winner = 'latitude') AS latitude,
           max(whole) FILTER (winner = 'computeat') AS as_of, max(whole) FILTER (winner = 'precision') AS p,
           max(number) FILTER (winner = 'smoothing') AS alpha
    FROM members GROUP BY ALL),
judged AS (
    SELECT *, CASE WHEN route NOT IN ('request', 'driver') THEN 'bad_route'
                   WHEN body IS NULL OR has_wrong_type THEN 'bad_body'
                   WHEN has_point IS NOT TRUE THEN 'no_point' END AS problem
    FROM lookup_calls LEFT JOIN objects USING (call_id) LEFT JOIN bodies USING (call_id))
SELECT call_id, problem, if(problem IS NULL, route, NULL) AS side,
       if(problem IS NULL, coalesce(longitude, 0), NULL) AS longitude,
       if(problem IS NULL, coalesce(latitude, 0), NULL) AS latitude,
       if(problem IS NULL, coalesce(as_of, 0), NULL) AS as_of,
       if(problem IS NULL, coalesce(p, 0), NULL) AS p,
       if(problem IS NULL, coalesce(alpha, 0), NULL) AS alpha
FROM judged"""

CALLS = f"""calls AS ({DECODE_LOOKUP_CALLS}),
asked AS (SELECT call_id AS probe_id, side, longitude, latitude, as_of, p, alpha FROM calls WHERE problem IS NULL)"""

ANSWER_LOOKUP_CALLS = f"""
WITH {CALLS}, {_SHAPES}, {_CANDIDATES}, {SCORES}
SELECT call_id,
       CASE problem WHEN 'bad_route' THEN 404 WHEN 'bad_body' THEN 400 WHEN 'no_point' THEN 500 ELSE 200 END AS status,
       n_rates, result
FROM calls LEFT JOIN scores ON probe_id = call_id"""
