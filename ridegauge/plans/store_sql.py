"""DuckDB SQL equivalents of the queries in `store`."""

from ridegauge.plans.common_sql import ATTEMPT_COUNTS, LOCATED, ZONE_POLYGONS, day_of
from ridegauge.plans.rates_sql import ZONE_TICK_RATES

BACKFILL_RATE_STORE = f"""
SELECT side, {day_of("computed_at")} AS rate_day, count(*) AS n_rates, count(DISTINCT zone_name) AS n_zones,
       sum(matched)::BIGINT AS matched, sum(total)::BIGINT AS total, avg(rate) AS mean_rate
FROM ({ZONE_TICK_RATES}) GROUP BY ALL"""

MERGE_LATE_ATTEMPTS = f"""
WITH {LOCATED}
SELECT side, zone_name, computed_at, {ATTEMPT_COUNTS}, avg(is_match::INT) FILTER (NOT is_late) AS previous_rate,
       CASE WHEN bool_and(is_late) THEN 'inserted' WHEN bool_or(is_late) THEN 'updated' ELSE 'kept' END AS outcome
FROM (SELECT *, epoch_us(received_at) > (computed_at::HUGEINT + 60) * 1000000 AS is_late FROM located)
GROUP BY ALL"""

EXPORT_RATE_DOCUMENTS = f"""
SELECT side, zone_name, computed_at, rate, 'Polygon' AS polygon_type, coordinates
FROM ({ZONE_TICK_RATES})
JOIN (SELECT zone_name, arg_min(rings, wkt) AS coordinates FROM {ZONE_POLYGONS} GROUP BY ALL) USING (zone_name)"""

MIGRATE_RATE_STORE = """
SELECT doc_id, side, zone_name, computed_at, rate, polygon.type AS polygon_type, polygon.coordinates
FROM rate_history"""

ARCHIVE_OLD_RATES = """
SELECT doc_id, side, zone_name, computed_at, rate,
       if(is_old AND row_number() OVER alike > 10, 'archive', 'live') AS tier
FROM (SELECT *, computed_at < 1745024400 AS is_old FROM rate_history)
WINDOW alike AS (PARTITION BY is_old, side, zone_name, polygon.coordinates ORDER BY computed_at DESC, doc_id)"""

COMPACT_RATE_HISTORY = """
SELECT min(doc_id) AS doc_id, side, zone_name, computed_at, rate, count(*) AS n_copies
FROM rate_history GROUP BY side, zone_name, computed_at, rate, polygon"""

ZONE_SHAPE_VERSIONS = """
WITH marked AS (
    SELECT *, polygon.coordinates IS DISTINCT FROM lag(polygon.coordinates) OVER zone AS opens
    FROM rate_history WINDOW zone AS (PARTITION BY zone_name ORDER BY computed_at, doc_id)),
numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY zone_name ORDER BY computed_at, doc_id)::BIGINT AS version_no
    FROM marked)
SELECT zone_name, version_no, min(computed_at) AS first_at, max(computed_at) AS last_at,
       lead(min(computed_at)) OVER (PARTITION BY zone_name ORDER BY version_no) AS next_at,
       count(*) AS n_documents, max(len(flatten(polygon.coordinates)))::INT AS n_vertices
FROM numbered GROUP BY zone_name, version_no"""
