"""DuckDB SQL equivalents of the queries in `trends`."""

SMOOTHED_ZONE_SERIES = """
WITH numbered AS (
    SELECT side, zone_name, computed_at, rate,
           row_number() OVER (PARTITION BY side, zone_name ORDER BY computed_at DESC, doc_id) AS n
    FROM rate_history),
ticks AS (SELECT side, zone_name, computed_at, min(n) AS newest FROM numbered GROUP BY ALL)
SELECT side, zone_name, ticks.computed_at, count(*) AS n_rates,
       sum(0.1 * pow(0.9, n - newest) * rate) FILTER (n - newest < 3) AS smoothed_3,
       sum(0.1 * pow(0.9, n - newest) * rate) AS smoothed_all
FROM ticks JOIN numbered USING (side, zone_name) WHERE n >= newest GROUP BY ALL"""

TUNE_SMOOTHING = """
WITH series AS (
    SELECT side, zone_name, avg(rate) AS rate,
           row_number() OVER (PARTITION BY side, zone_name ORDER BY computed_at) AS n
    FROM rate_history GROUP BY side, zone_name, computed_at),
earlier AS (
    SELECT side, zone_name, a.n, a.rate AS actual, a.n - b.n - 1 AS i, b.rate, unnest([1, 3, 10, 30])::BIGINT AS p
    FROM series a JOIN series b USING (side, zone_name) WHERE a.n - b.n BETWEEN 1 AND 30),
errors AS (
    SELECT side, zone_name, alpha, p, n, actual - sum(alpha * pow(1 - alpha, i) * rate ORDER BY i) AS error
    FROM (SELECT *, unnest([0.1, 0.3, 0.5, 0.7, 0.9])::DOUBLE AS alpha FROM earlier WHERE i < p)
    GROUP BY side, zone_name, alpha, p, n, actual)
SELECT *, row_number() OVER (PARTITION BY side, zone_name ORDER BY round(mse, 13), p, alpha) = 1 AS is_best
FROM (SELECT side, zone_name, alpha, p, count(*) AS n_predictions, avg(error * error ORDER BY n) AS mse
      FROM errors GROUP BY ALL)"""

RATE_ANOMALIES = """
SELECT doc_id, side, zone_name, computed_at, rate, avg(rate) OVER recent AS baseline_mean,
       (rate - baseline_mean) / stddev_samp(rate) OVER recent AS z_score
FROM rate_history
WINDOW recent AS (PARTITION BY side, zone_name ORDER BY computed_at, doc_id ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
QUALIFY count(*) OVER recent >= 10 AND min(rate) OVER recent < max(rate) OVER recent AND abs(z_score) > 3 + 1e-10"""
