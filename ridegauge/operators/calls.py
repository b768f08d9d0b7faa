"""Strict decoding of the JSON bodies of raw lookup calls.

`from_json` alone is both too strict and too lenient: it matches keys case-sensitively, but accepts
quoted numbers and ignores trailing text. To work around this, every string in a body is prefixed with a
marker and the known keys are normalized. Quoted values then no longer parse as numbers or objects, and a
body cannot spoof the unmarked end sentinel that is appended to it.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridegauge.functions.evaluation import once
from ridegauge.functions.numbers import is_finite, parse_decimal, parse_integer
from ridegauge.operators.attempts import SIDES

# Map each probe column to its JSON key in the body or in the nested `point` object.
POINT_KEYS = {"longitude": "longitude", "latitude": "latitude"}
BODY_KEYS = {"as_of": "computeAt", "p": "precision", "alpha": "smoothing"}

_INTEGER_FIELDS = ("as_of", "p")
_STRING_MARKER = "~"
_KNOWN_KEYS = ("point", *POINT_KEYS.values(), *BODY_KEYS.values())
_JSON_STRING = r'"((?:[^"\\]++|\\.?+)*+)("?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def decode_calls(calls: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Decode `route` and `body_json` into a probe's `side`, point, `as_of`, `p` and `alpha` for each `call_id`.

    For an invalid call, `problem` is bad_route, bad_body or no_point and the probe columns are null.
    Keys are case-insensitive, unknown keys are ignored, and missing or null numbers default to 0. A
    duplicate key takes its last value, but all of its values must have the correct type. The columns
    listed in `keep` are passed through.
    """
    items = F.col("parsed.items")
    body = F.get(items, 0)
    ends_at_sentinel = (F.size(items) == 2) & F.get(items, 1)["end"].isNotNull()
    is_object = F.col("parsed.broken").isNull() & body.isNotNull() & ends_at_sentinel
    point_json = body[f"{_STRING_MARKER}point"]
    marked = calls.withColumn("marked", once(_mark_json_strings(F.col("body_json"))))
    is_mistyped = F.when(
        _has_duplicate_key(F.col("marked")), _has_wrong_type(F.col("marked"))
    )
    marked = marked.withColumn("is_mistyped", once(is_mistyped))
    parsed = marked.withColumn("parsed", once(_parse_json_strict(F.col("marked"))))
    parsed = parsed.withColumn(
        "point",
        once(
            F.from_json(
                point_json, f"struct<{_string_fields_ddl(*POINT_KEYS.values())}>"
            )
        ),
    )

    raw_fields = {
        name: F.col("point")[_STRING_MARKER + key] for name, key in POINT_KEYS.items()
    }
    raw_fields |= {name: body[_STRING_MARKER + key] for name, key in BODY_KEYS.items()}
    values = [
        (parse_integer if name in _INTEGER_FIELDS else parse_decimal)(text).alias(name)
        for name, text in raw_fields.items()
    ]
    with_values = parsed.select("*", F.inline(F.array(F.struct(*values))))

    number_errors = [
        text.isNotNull() & ~is_finite(F.col(name)).eqNullSafe(True)
        for name, text in raw_fields.items()
    ]
    problem = (
        F.when(~F.col("route").isin(*SIDES).eqNullSafe(True), "bad_route")
        .when(
            ~is_object | reduce(or_, number_errors) | ~point_json.startswith("{"),
            "bad_body",
        )
        .when(F.col("is_mistyped"), "bad_body")
        .when(point_json.isNull(), "no_point")
    )
    is_valid = F.col("problem").isNull()
    return with_values.withColumn("problem", problem).select(
        "call_id",
        *keep,
        "problem",
        F.when(is_valid, F.col("route")).alias("side"),
        *[
            F.when(is_valid, F.coalesce(name, F.lit(0))).alias(name)
            for name in raw_fields
        ],
    )


def _mark_json_strings(body: Column) -> Column:
    marked = F.regexp_replace(body, _JSON_STRING, f'"{_STRING_MARKER}$1$2')
    for key in _KNOWN_KEYS:
        marked = F.regexp_replace(
            marked,
            f'"{_STRING_MARKER}(?!{key}"){_json_key_pattern(key)}"',
            f'"{_STRING_MARKER}{key}"',
        )
    return marked


def _has_duplicate_key(marked: Column) -> Column:
    """Check whether a known key occurs twice anywhere, i.e. truncating at its second occurrence changes the text."""
    return reduce(
        or_,
        [
            F.substring_index(marked, f'"{_STRING_MARKER}{key}"', 2) != marked
            for key in _KNOWN_KEYS
        ],
    )


def _has_wrong_type(marked: Column) -> Column:
    """Check whether any value of a known key has the wrong type, including values overridden by a duplicate key."""

    def extract_values(objects: Column, *keys: str) -> Column:
        # Parsing as a map preserves duplicate keys. Re-serializing it writes every value as a string, removing nesting.
        flat_json = F.to_json(
            F.from_json(
                F.concat(F.lit("["), objects, F.lit("]")), "array<map<string, string>>"
            )
        )
        entry_pattern = (
            rf'[{{,]"{_STRING_MARKER}(?:{"|".join(keys)})":("(?:[^"\\]++|\\.)*+")'
        )
        joined_values = F.array_join(
            F.regexp_extract_all(flat_json, F.lit(entry_pattern)), ","
        )
        return F.from_json(
            F.concat(F.lit("["), joined_values, F.lit("]")), "array<string>"
        )

    def has_invalid_number(data_type: str, values: Column) -> Column:
        return F.array_join(
            values.try_cast(f"array<{data_type}>").cast("array<string>"), "", "NaN"
        ).rlike("NaN|Infinity")

    points = extract_values(marked, "point")
    integers = extract_values(marked, *[BODY_KEYS[name] for name in _INTEGER_FIELDS])
    decimals = F.concat(
        extract_values(marked, BODY_KEYS["alpha"]),
        extract_values(F.array_join(points, ","), *POINT_KEYS.values()),
    )
    has_non_object_point = F.concat_ws("\0", F.lit(""), points).rlike(r"\x00[^{]")
    return (
        has_non_object_point
        | has_invalid_number("bigint", integers)
        | has_invalid_number("double", decimals)
    )


def _parse_json_strict(marked: Column) -> Column:
    """Parse into a struct of `items` (the body and the end sentinel) and `broken` (set on a syntax error)."""
    wrapped = F.concat(F.lit('{"items": ['), marked, F.lit(', {"end": 0}]}'))
    item_schema = (
        f"struct<{_string_fields_ddl('point', *BODY_KEYS.values())}, end: string>"
    )
    return F.from_json(
        wrapped, f"items array<{item_schema}>, broken string", _STRICT_JSON_OPTIONS
    )


def _string_fields_ddl(*keys: str) -> str:
    return ", ".join(f"`{_STRING_MARKER}{key}`: string" for key in keys)


def _json_key_pattern(key: str) -> str:
    """Build a case-insensitive regex for `key` that also matches JSON Unicode escapes of its letters."""
    return "".join(
        rf"(?:[{lower}{upper}]|\\u00(?i:{ord(lower):x}|{ord(upper):x}))"
        for lower, upper in zip(key.lower(), key.upper())
    )
