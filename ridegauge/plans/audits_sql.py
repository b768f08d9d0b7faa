"""DuckDB reference SQL for the queries in `audits` that can be expressed in SQL."""

from ridegauge.plans.common_sql import USABLE, day_of

ATTEMPT_QUALITY_PROFILE = f"""
WITH marked AS (
    SELECT *, [matching_id, request_id, driver_id] AS ids,
           [request_latitude, request_longitude, driver_latitude, driver_longitude] AS coordinates,
           row_number() OVER (PARTITION BY ids, coordinates, is_match, computed_at ORDER BY received_at) AS copy_no
    FROM attempts)
SELECT {day_of("epoch(received_at)")} AS received_day, count(*) AS n_rows,
       count(*) FILTER (list_count(ids) + list_count(coordinates) < 7
                        OR is_match IS NULL OR computed_at IS NULL) AS n_null,
       count(*) FILTER (list_bool_or([NOT isfinite(c) FOR c IN coordinates])) AS n_non_finite,
       count(*) FILTER (list_contains(ids, '')) AS n_empty_id,
       count(*) FILTER (coordinates[1:2] = [0, 0] OR coordinates[3:4] = [0, 0]) AS n_zero_point,
       count(*) FILTER (copy_no > 1) AS n_repeats
FROM marked GROUP BY ALL"""

MATCHING_RUN_AUDIT = f"""
WITH {USABLE},
marked AS (
    SELECT *,
           count(DISTINCT if(is_match, driver_id, NULL))
               OVER (PARTITION BY matching_id, computed_at, request_id) AS cars,
           count(DISTINCT if(is_match, request_id, NULL))
               OVER (PARTITION BY matching_id, computed_at, driver_id) AS riders
    FROM usable)
SELECT matching_id, computed_at, count(*) AS n_rows, count(DISTINCT request_id) AS n_requests,
       count(DISTINCT driver_id) AS n_drivers, count(DISTINCT (request_id, driver_id)) AS n_pairs,
       n_requests * n_drivers - n_pairs AS n_missing,
       count(DISTINCT request_id) FILTER (cars > 1) AS double_requests,
       count(DISTINCT driver_id) FILTER (riders > 1) AS double_drivers,
       n_rows = n_pairs AND n_missing = 0 AND double_requests = 0 AND double_drivers = 0 AS is_clean
FROM marked GROUP BY matching_id, computed_at"""

ARRIVAL_LATENESS = f"""
WITH {USABLE},
judged AS (
    SELECT *, epoch_us(received_at) > (period_start::HUGEINT + 300 + allowed_seconds) * 1000000 AS is_late
    FROM (SELECT unnest([0, 60, 300, 600, 1800, 7200]) AS allowed_seconds) LEFT JOIN usable ON true),
periods AS (
    SELECT allowed_seconds, period_start, count(is_late) AS n, count(*) FILTER (is_late) AS late,
           abs(avg(is_match::INT) - avg(is_match::INT) FILTER (NOT is_late)) AS error
    FROM judged GROUP BY ALL)
SELECT allowed_seconds, sum(late)::BIGINT AS n_late, sum(late) / nullif(sum(n), 0) AS late_share,
       count(*) FILTER (late > 0) AS n_periods_hit, max(error) AS max_rate_error
FROM periods GROUP BY ALL"""
