"""DuckDB SQL equivalents of the statistical fits in `models`. The other models have no unique expected result."""

from ridegauge.plans.common_sql import ENTITY_COUNTS, POINTS, cell
from ridegauge.plans.rates_sql import ENTITY_MATCH_RATE

SUPPLY_RESPONSE_FIT = f"""
WITH rates AS ({ENTITY_MATCH_RATE}),
observations AS (
    SELECT zone_name, ln(d.total / r.total) AS x, r.rate AS y
    FROM rates r JOIN rates d USING (zone_name, period_start) WHERE r.side = 'request' AND d.side = 'driver')
SELECT zone_name, count(*) AS n_periods,
       CASE WHEN n_periods >= 3 AND min(x) < max(x) THEN regr_slope(y, x) END AS slope,
       CASE WHEN n_periods >= 3 AND min(x) < max(x) THEN regr_intercept(y, x) END AS intercept
FROM observations GROUP BY zone_name"""

SHRUNK_CELL_RATES = f"""
WITH {POINTS},
squares AS (
    SELECT *, sum(matched) OVER (PARTITION BY side) / sum(total) OVER (PARTITION BY side) AS m
    FROM (SELECT side, {cell(128)}, {ENTITY_COUNTS} FROM points GROUP BY ALL)),
likelihoods AS (
    SELECT side, k,
           sum(CASE WHEN m IN (0, 1) THEN 0
                    ELSE lgamma(k * m + matched) - lgamma(k * m) + lgamma(k * (1 - m) + total - matched)
                         - lgamma(k * (1 - m)) - lgamma(k + total) + lgamma(k) END) AS likelihood
    FROM (SELECT *, (1 << unnest(range(11)))::INT AS k FROM squares) GROUP BY ALL),
chosen AS (
    SELECT side, min(k) AS strength
    FROM (FROM likelihoods QUALIFY likelihood >= max(likelihood) OVER (PARTITION BY side) - 1e-9) GROUP BY ALL)
SELECT side, cell_x, cell_y, matched, total, strength, (matched + strength * m) / (total + strength) AS rate
FROM squares JOIN chosen USING (side)"""
