"""DuckDB SQL for the expected results of streaming jobs after they have processed all input.

The SQL for jobs that also have a named query is defined in `plans.streams_sql`.
"""

from ridegauge.plans.common_sql import (
    ATTEMPT_COUNTS,
    ENTITY_COUNTS,
    FILE_POINTS,
    LOCATED,
    USABLE,
    cell,
    floor_to,
)
from ridegauge.plans.streams_sql import AGGREGATE_TOPIC_BATCHES

SQUARE_RATES = f"""
WITH {FILE_POINTS}
SELECT side, {cell(128)}, {floor_to("computed_at", 300)} AS period_start, {ENTITY_COUNTS} FROM points GROUP BY ALL"""

RUNNING_RATES = f"""
SELECT side, zone_name, computed_at, sum(matched)::BIGINT AS matched, sum(total)::BIGINT AS total,
       sum(matched) / sum(total) AS rate
FROM ({AGGREGATE_TOPIC_BATCHES}) GROUP BY ALL"""

FINAL_PERIOD_RATES = f"""
WITH {LOCATED}
SELECT side, zone_name, period_start, {ATTEMPT_COUNTS}
FROM located WHERE epoch_us(received_at) <= (period_start::HUGEINT + 900) * 1000000 GROUP BY ALL"""

DEDUPLICATED_ATTEMPTS = f"WITH {USABLE} SELECT DISTINCT * EXCLUDE (received_at, period_start, night) FROM usable"

SMOOTHED_RATES = """
SELECT side, zone_name, count(*) AS n_seen, least(count(*), 3) AS n_rates, max(computed_at) AS newest_at,
       sum(0.1 * pow(0.9, recency) * rate) FILTER (recency < 3) AS result
FROM (SELECT *, row_number() OVER (PARTITION BY side, zone_name ORDER BY computed_at DESC, doc_id) - 1 AS recency
      FROM rate_history)
GROUP BY ALL"""
