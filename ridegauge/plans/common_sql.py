"""Shared SQL fragments for the DuckDB reference queries. They favour simplicity over performance."""

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_RING_PATTERN = rf" *\( *{NUMBER_PATTERN} +{NUMBER_PATTERN} *(, *{NUMBER_PATTERN} +{NUMBER_PATTERN} *)*\) *"

ATTEMPT_COUNTS = "count(*) FILTER (is_match) AS matched, count(*) AS total, avg(is_match::INT) AS rate"
ENTITY_COUNTS = """count(DISTINCT entity_id) FILTER (is_match) AS matched, count(DISTINCT entity_id) AS total,
                   count(DISTINCT entity_id) FILTER (is_match) / count(DISTINCT entity_id) AS rate"""
SMOOTHED_RATE = "coalesce(sum(alpha * pow(1 - alpha, recency) * rate), 0)"


def floor_to(time: str, interval: int) -> str:
    """Return SQL that rounds a time down to a multiple of `interval`."""
    return f"({time} - ({time} % {interval} + {interval}) % {interval})"


def day_of(time: str) -> str:
    """Return SQL for the UTC date of a time in epoch seconds."""
    return f"(DATE '1970-01-01' + floor(({time}) / 86400)::INT)"


def night_of(time: str) -> str:
    """Return SQL for the start date of the night (noon to noon UTC) containing a time in epoch seconds."""
    return day_of(f"{time} - 43200")


def hour_of(time: str) -> str:
    """Return SQL for the UTC hour of a time in epoch seconds."""
    return f"(({time} - {floor_to(time, 86400)}) // 3600)::INT"


def cell(scale: int | str) -> str:
    """Return SQL for the `cell_x` and `cell_y` columns at `scale` cells per degree."""
    return f"floor(longitude * {scale})::BIGINT AS cell_x, floor(latitude * {scale})::BIGINT AS cell_y"


def metres(a: str, b: str) -> str:
    """Return SQL for the haversine distance in metres between the points with column prefixes `a` and `b`."""
    return f"""(2 * 6371000 * asin(sqrt(least(1, greatest(0, pow(sin(radians({b}latitude - {a}latitude) / 2), 2)
               + cos(radians({a}latitude)) * cos(radians({b}latitude))
                 * pow(sin(radians({b}longitude - {a}longitude) / 2), 2))))))"""


def select_points(attempts: str) -> str:
    """Return SQL that unpivots each attempt into a request point and a driver point."""
    return " UNION ALL ".join(
        f"""SELECT *, '{side}' AS side, {side}_id AS entity_id,
                   {side}_longitude AS longitude, {side}_latitude AS latitude FROM {attempts}"""
        for side in ("request", "driver")
    )


def select_polygons(zones: str) -> str:
    """Return SQL that parses `wkt` into `rings` and keeps only valid polygons."""
    return rf"""
        SELECT * FROM (
          SELECT *, [[[TRY_CAST(n AS DOUBLE) FOR n IN regexp_extract_all(v, '[^ ]+')] FOR v IN string_split(r, ',')]
                     FOR r IN regexp_extract_all(wkt, '\(([^()]*)\)', 1)] AS rings
          FROM {zones} WHERE regexp_full_match(wkt, ' *(?i:POLYGON) *\({_RING_PATTERN}(,{_RING_PATTERN})*\) *'))
        WHERE list_bool_and([len(r) >= 4 AND r[1] = r[-1] FOR r IN rings])
          AND list_bool_and([coalesce(isfinite(n), false) FOR n IN flatten(flatten(rings))])"""


def select_edges(polygons: str, key: str) -> str:
    """Return SQL that explodes polygons into one row per edge, with the polygon's `key` and number."""
    return f"""
        SELECT {key}, polygon_no, ring[i][1] AS x1, ring[i][2] AS y1, ring[i + 1][1] AS x2, ring[i + 1][2] AS y2
        FROM (SELECT *, unnest(range(1, len(ring))) AS i
              FROM (SELECT {key}, polygon_no, unnest(rings) AS ring
                    FROM (SELECT *, row_number() OVER () AS polygon_no FROM {polygons})))"""


def select_covering_keys(points: str, polygons: str, key: str = "zone_name") -> str:
    """Return SQL that pairs each distinct point with the keys of the polygons covering it, using ray casting."""
    return f"""
        WITH edges AS MATERIALIZED ({select_edges(polygons, key)})
        SELECT DISTINCT longitude, latitude, {key} FROM (
          SELECT *, (x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) AS turn
          FROM (SELECT DISTINCT longitude, latitude FROM {points} WHERE isfinite(longitude) AND isfinite(latitude))
          JOIN edges ON latitude BETWEEN least(y1, y2) AND greatest(y1, y2))
        GROUP BY longitude, latitude, {key}, polygon_no
        HAVING bool_or(turn = 0 AND longitude BETWEEN least(x1, x2) AND greatest(x1, x2))
            OR count(*) FILTER ((y1 > latitude) <> (y2 > latitude) AND (turn > 0) = (y2 > y1)) % 2 = 1"""


def located(points: str) -> str:
    """Return SQL that spatially joins points to the current zones, with one row per point and covering zone."""
    return f"SELECT * FROM {points} JOIN ({select_covering_keys(points, ZONE_POLYGONS)}) USING (longitude, latitude)"


def select_decoded_lines(lines: str, text_col: str) -> str:
    """Return SQL that parses lines into the nine attempt fields, with a rejection `reason` for invalid lines."""
    coordinates_valid = " AND ".join(
        f"regexp_full_match(f[{i}], ' *{NUMBER_PATTERN} *') AND coalesce(isfinite(TRY_CAST(f[{i}] AS DOUBLE)), false)"
        for i in (3, 4, 6, 7)
    )
    return f"""
        SELECT * EXCLUDE (f), f[1] AS matching_id, f[2] AS request_id,
               TRY_CAST(f[3] AS DOUBLE) AS request_latitude, TRY_CAST(f[4] AS DOUBLE) AS request_longitude,
               f[5] AS driver_id,
               TRY_CAST(f[6] AS DOUBLE) AS driver_latitude, TRY_CAST(f[7] AS DOUBLE) AS driver_longitude,
               lower(f[8]) = 'true' AS is_match, TRY_CAST(f[9] AS BIGINT) AS computed_at,
               CASE WHEN {text_col} IS NULL THEN 'no_payload'
                    WHEN len(f) <> 9 THEN 'field_count'
                    WHEN NOT ({coordinates_valid}) THEN 'coordinate'
                    WHEN lower(f[8]) NOT IN ('true', 'false') THEN 'flag'
                    WHEN NOT regexp_full_match(f[9], '[+-]?[0-9]+') OR TRY_CAST(f[9] AS BIGINT) IS NULL THEN 'time'
               END AS reason
        FROM (SELECT *, string_split(rtrim({text_col}, ','), ',') AS f FROM {lines})"""


def newest(candidates: str, tie_breakers: str, partition_by: str = "probe_id") -> str:
    """Return SQL for each probe's latest `abs(p)` rates at or before `as_of` (all if `p` is 0), ranked by `recency`."""
    return f"""
        SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY computed_at DESC, {tie_breakers}) - 1 AS recency
        FROM {candidates} WHERE computed_at <= as_of
        QUALIFY p = 0 OR recency < abs(p::HUGEINT)"""


ZONE_POLYGONS = f"({select_polygons('zones')})"
ZONE_LINES = """(SELECT line_no, split_part(line_text, '|', 1) AS wkt,
                        nullif(split_part(line_text, '|', 2), '') AS zone_name FROM zone_file)"""
DRAFT_POLYGONS = f"({select_polygons(ZONE_LINES)} AND zone_name IS NOT NULL)"

USABLE = f"""usable AS (
    SELECT *, {floor_to("computed_at", 300)} AS period_start, {night_of("computed_at")} AS night
    FROM attempts
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(COLUMNS('itude$')))"""
POINTS = f"{USABLE}, points AS ({select_points('usable')})"
LOCATED = f"{POINTS}, located AS ({located('points')})"
PICKUPS = f"""{USABLE}, pickups AS (
    SELECT request_id, request_longitude AS longitude, request_latitude AS latitude, bool_or(is_match) AS is_match
    FROM usable GROUP BY ALL)"""

FILE_LINES = r"""files AS (
    SELECT object_key, file_text FROM landing_files
    WHERE starts_with(object_key, 'data') AND ends_with(object_key, '.csv')),
lines AS (
    SELECT object_key, line_no, regexp_replace(piece, '\r$', '') AS line_text
    FROM (SELECT object_key, len(pieces) AS n, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS line_no
          FROM (SELECT object_key, string_split(file_text, chr(10)) AS pieces FROM files))
    WHERE line_no < n OR piece <> '')"""
FILE_POINTS = f"""{FILE_LINES},
valid AS (SELECT * FROM ({select_decoded_lines("lines", "line_text")}) WHERE reason IS NULL),
points AS ({select_points("valid")})"""
RECORDS = "records AS (SELECT DISTINCT * FROM topic_records WHERE topic_name = 'matching-data')"
